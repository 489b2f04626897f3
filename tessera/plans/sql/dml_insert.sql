-- Sale text cast into a typed table; failing rows rejected; keys in insertion order.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS _cust,
         CASE WHEN regexp_full_match(trim(sales_amount), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_amount) AS DOUBLE) END AS _amount,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(split_part(transaction_date, '/', 1) || '/' || split_part(transaction_date, '/', 2) || '/20' || split_part(transaction_date, '/', 3), '%m/%d/%Y')::DATE END AS _day
  FROM sale_feed
), ok AS (
  SELECT * FROM t
  WHERE NOT (coalesce(trim(customer_id) <> '', false) AND _cust IS NULL)
    AND NOT (coalesce(trim(sales_amount) <> '', false) AND _amount IS NULL)
    AND NOT (coalesce(transaction_date <> '', false) AND _day IS NULL)
)
SELECT row_number() OVER (ORDER BY source_file NULLS FIRST, transaction_id NULLS FIRST, updated_date NULLS FIRST, customer_id NULLS FIRST, product NULLS FIRST, store NULLS FIRST, transaction_date NULLS FIRST, sales_amount NULLS FIRST, order_source NULLS FIRST, payment_method NULLS FIRST, order_state NULLS FIRST, created_date NULLS FIRST) AS sale_key,
       transaction_id, _cust AS customer_id, product, store, _day AS sale_date, _amount AS sales_amount,
       order_state, updated_date, source_file
FROM ok
