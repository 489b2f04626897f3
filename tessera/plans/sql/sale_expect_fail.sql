-- Per delivery: rows, violating rows and whether it was written.
WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS INTEGER) END AS _cid,
         CASE WHEN regexp_full_match(trim(sales_amount), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_amount) AS DOUBLE) END AS _amt
  FROM sale_feed
), flagged AS (
  SELECT *,
         coalesce(trim(customer_id) <> '', false) AND _cid IS NULL AS _cf,
         coalesce(trim(sales_amount) <> '', false) AND _amt IS NULL AS _af
  FROM typed
), bronze AS (
  SELECT transaction_id, _cid AS customer_id, product, store, transaction_date, _amt AS sales_amount,
         order_source, payment_method, order_state, created_date, updated_date, source_file,
         CASE WHEN _cf OR _af THEN '{' || concat_ws(',',
              CASE WHEN _cf THEN '"customer_id":' || to_json(customer_id) END,
              CASE WHEN _af THEN '"sales_amount":' || to_json(sales_amount) END) || '}' END AS _rescued_data
  FROM flagged
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE transaction_id IS NULL OR store IS NULL OR _rescued_data IS NOT NULL) AS violating_rows,
       CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL OR store IS NULL OR _rescued_data IS NOT NULL) > 0 THEN 'failed' ELSE 'written' END AS status
FROM bronze GROUP BY source_file
