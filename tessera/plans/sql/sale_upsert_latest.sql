-- One row per transaction: latest updated date, then source file, then state.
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
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY coalesce(CASE WHEN regexp_full_match(updated_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(split_part(updated_date, '/', 1) || '/' || split_part(updated_date, '/', 2) || '/20' || split_part(updated_date, '/', 3), '%m/%d/%Y')::DATE END, DATE '0001-01-01') DESC,
         source_file DESC, order_state DESC, customer_id DESC NULLS LAST, product DESC NULLS LAST, store DESC NULLS LAST,
         transaction_date DESC NULLS LAST, sales_amount DESC NULLS LAST, order_source DESC NULLS LAST,
         payment_method DESC NULLS LAST, created_date DESC NULLS LAST, updated_date DESC NULLS LAST) AS _rn
  FROM silver
) WHERE _rn = 1
