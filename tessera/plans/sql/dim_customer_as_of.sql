-- Customer versions valid at 2024-07-01 00:00 UTC.
WITH dim_customer_versions AS (
  SELECT customer_id, name, email, address, created_date, updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_date ORDER BY source_file DESC, email DESC NULLS LAST, name DESC NULLS LAST, address DESC NULLS LAST, created_date DESC NULLS LAST) AS _rn
    FROM customer_feed WHERE customer_id IS NOT NULL AND updated_date IS NOT NULL
  ) WHERE _rn = 1
), dim_customer AS (
  SELECT customer_id, name, email, address, created_date, updated_date, updated_date AS __START_AT,
         lead(updated_date) OVER (PARTITION BY customer_id ORDER BY updated_date) AS __END_AT
  FROM dim_customer_versions
)
SELECT customer_id, name, email, address, __START_AT, __END_AT FROM dim_customer
WHERE __START_AT <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '2024-07-01 00:00:00+00')
