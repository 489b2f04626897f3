-- Store versions that skipped a delivery or changed their business key.
WITH feed AS (
  SELECT *, try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE AS delivered
  FROM (SELECT * FROM store_feed UNION ALL BY NAME SELECT * FROM store_recode_feed)
), picked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, updated_date ORDER BY source_file DESC, name DESC NULLS LAST, business_key DESC) AS rn,
         min(delivered) OVER (PARTITION BY store_id, updated_date) AS delivery_date
  FROM feed WHERE business_key IS NOT NULL AND store_id IS NOT NULL AND updated_date IS NOT NULL
), versions AS (
  SELECT store_id, updated_date AS __START_AT, business_key, lag(business_key) OVER (PARTITION BY store_id ORDER BY updated_date) AS previous_business_key,
         delivery_date
  FROM picked WHERE rn = 1
), deliveries AS (SELECT DISTINCT source_file, delivered FROM feed)
SELECT * FROM (
  SELECT store_id, __START_AT, business_key, previous_business_key, coalesce(previous_business_key <> business_key, false) AS business_key_changed,
         delivery_date, (SELECT count(*) FROM deliveries d WHERE d.delivered >= CAST(v.__START_AT AS DATE) AND d.delivered < v.delivery_date) AS skipped_deliveries
  FROM versions v)
WHERE skipped_deliveries > 0 OR business_key_changed
