-- Passed and failed rows per delivery and rule.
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
r AS (
  SELECT source_file, 'valid_transaction_id' AS rule_name, transaction_id IS NOT NULL AS ok FROM bronze
  UNION ALL SELECT source_file, 'valid_store', store IS NOT NULL FROM bronze
  UNION ALL SELECT source_file, 'no_rescued_data', _rescued_data IS NULL FROM bronze
  UNION ALL SELECT source_file, 'positive_amount', coalesce(sales_amount > 0, false) FROM bronze
)
SELECT source_file, rule_name, count(*) FILTER (WHERE ok) AS passed_records, count(*) FILTER (WHERE NOT ok) AS failed_records
FROM r GROUP BY ALL
