-- Newest row per customer by updated date, source file, then e-mail.
SELECT customer_id, name, email, address, created_date, updated_date, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_date DESC, source_file DESC, email DESC NULLS LAST,
         name DESC NULLS LAST, address DESC NULLS LAST, created_date DESC NULLS LAST) AS _rn
  FROM customer_feed WHERE customer_id IS NOT NULL AND updated_date IS NOT NULL
) WHERE _rn = 1
