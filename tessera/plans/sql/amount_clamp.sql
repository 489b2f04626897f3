-- Clean sales with amounts clamped to [1, 500].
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
),
silver AS (
  SELECT * EXCLUDE (_rescued_data) FROM bronze
  WHERE transaction_id IS NOT NULL AND store IS NOT NULL AND _rescued_data IS NULL
)
SELECT transaction_id, source_file, CASE WHEN sales_amount < 1.0 THEN 1.0 WHEN sales_amount > 500.0 THEN 500.0 ELSE sales_amount END AS sales_amount,
       coalesce(sales_amount < 1.0 OR sales_amount > 500.0, false) AS clamped
FROM silver
