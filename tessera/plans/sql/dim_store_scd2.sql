-- Store SCD2 dimension.
WITH dim_store_versions AS (
  SELECT store_id, business_key, name, email, city, address, phone_number, created_date, updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, updated_date ORDER BY source_file DESC, name DESC NULLS LAST, business_key DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, address DESC NULLS LAST, phone_number DESC NULLS LAST, created_date DESC NULLS LAST) AS _rn
    FROM store_feed WHERE store_id IS NOT NULL AND updated_date IS NOT NULL AND business_key IS NOT NULL
  ) WHERE _rn = 1
), dim_store AS (
  SELECT store_id, business_key, name, email, city, address, phone_number, created_date, updated_date, updated_date AS __START_AT,
         lead(updated_date) OVER (PARTITION BY store_id ORDER BY updated_date) AS __END_AT
  FROM dim_store_versions
)
SELECT * FROM dim_store
