-- Sales matched to dimension rows current at their delivery date.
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
),
s AS (SELECT *, try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE AS dd, CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(split_part(transaction_date, '/', 1) || '/' || split_part(transaction_date, '/', 2) || '/20' || split_part(transaction_date, '/', 3), '%m/%d/%Y')::DATE END AS _day FROM silver),
at_dates AS (SELECT DISTINCT dd FROM s),
cal AS (SELECT date_id, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS _day, min(try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE) AS dd FROM calendar_feed WHERE date_id IS NOT NULL GROUP BY ALL),
cust AS (SELECT customer_id, min(try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE) AS dd FROM customer_feed WHERE customer_id IS NOT NULL AND updated_date IS NOT NULL GROUP BY customer_id),
prod_state AS (
  SELECT at_date, product_id, sku FROM (
    SELECT a.dd AS at_date, p.product_id, p.sku,
           row_number() OVER (PARTITION BY a.dd, p.product_id ORDER BY p.updated_date DESC, p.source_file DESC, p.sku DESC) AS rn
    FROM at_dates a JOIN product_feed p ON try_strptime(regexp_extract(p.source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE <= a.dd
    WHERE p.product_id IS NOT NULL AND p.updated_date IS NOT NULL) WHERE rn = 1
),
store_state AS (
  SELECT at_date, store_id, business_key FROM (
    SELECT a.dd AS at_date, p.store_id, p.business_key,
           row_number() OVER (PARTITION BY a.dd, p.store_id ORDER BY p.updated_date DESC, p.source_file DESC, p.name DESC) AS rn
    FROM at_dates a JOIN store_feed p ON try_strptime(regexp_extract(p.source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE <= a.dd
    WHERE p.store_id IS NOT NULL AND p.updated_date IS NOT NULL AND p.business_key IS NOT NULL) WHERE rn = 1
)
SELECT s.transaction_id, c.date_id, CAST(s.customer_id AS BIGINT) AS customer_id, p.product_id, st.store_id,
       st.business_key AS store_business_key, s.sales_amount, s.dd AS delivery_date
FROM s
JOIN cal c ON c._day = s._day AND c.dd <= s.dd
JOIN cust cu ON cu.customer_id = s.customer_id AND cu.dd <= s.dd
JOIN prod_state p ON p.at_date = s.dd AND p.sku = s.product
JOIN store_state st ON st.at_date = s.dd AND st.business_key = s.store
