-- Monthly sales of every category path and of each shorter path from its root.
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
dim_date AS (
  SELECT DISTINCT date_id, date_num, date, year_month_number, calendar_quarter, month_num, month_name
  FROM calendar_feed WHERE date_id IS NOT NULL
),
dim_customer_versions AS (
  SELECT customer_id, name, email, address, created_date, updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_date ORDER BY source_file DESC, email DESC NULLS LAST, name DESC NULLS LAST, address DESC NULLS LAST, created_date DESC NULLS LAST) AS _rn
    FROM customer_feed WHERE customer_id IS NOT NULL AND updated_date IS NOT NULL
  ) WHERE _rn = 1
), dim_customer AS (
  SELECT customer_id, name, email, address, created_date, updated_date, updated_date AS __START_AT,
         lead(updated_date) OVER (PARTITION BY customer_id ORDER BY updated_date) AS __END_AT
  FROM dim_customer_versions
),
dim_product_versions AS (
  SELECT product_id, type, sku, name, published, is_featured, visibility_in_catalog, short_description, description, weight_lbs, created_date, updated_date, length_in, width_in, height_in, sale_price, regular_price, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, updated_date ORDER BY source_file DESC, sku DESC NULLS LAST, type DESC NULLS LAST, name DESC NULLS LAST, published DESC NULLS LAST, is_featured DESC NULLS LAST, visibility_in_catalog DESC NULLS LAST, short_description DESC NULLS LAST, description DESC NULLS LAST, weight_lbs DESC NULLS LAST, created_date DESC NULLS LAST, length_in DESC NULLS LAST, width_in DESC NULLS LAST, height_in DESC NULLS LAST, sale_price DESC NULLS LAST, regular_price DESC NULLS LAST, categories DESC NULLS LAST) AS _rn
    FROM product_feed WHERE product_id IS NOT NULL AND updated_date IS NOT NULL
  ) WHERE _rn = 1
), dim_product AS (
  SELECT product_id, type, sku, name, published, is_featured, visibility_in_catalog, short_description, description, weight_lbs, created_date, updated_date, length_in, width_in, height_in, sale_price, regular_price, categories, updated_date AS __START_AT,
         lead(updated_date) OVER (PARTITION BY product_id ORDER BY updated_date) AS __END_AT
  FROM dim_product_versions
),
dim_store_versions AS (
  SELECT store_id, business_key, name, email, city, address, phone_number, created_date, updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, updated_date ORDER BY source_file DESC, name DESC NULLS LAST, business_key DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, address DESC NULLS LAST, phone_number DESC NULLS LAST, created_date DESC NULLS LAST) AS _rn
    FROM store_feed WHERE store_id IS NOT NULL AND updated_date IS NOT NULL AND business_key IS NOT NULL
  ) WHERE _rn = 1
), dim_store AS (
  SELECT store_id, business_key, name, email, city, address, phone_number, created_date, updated_date, updated_date AS __START_AT,
         lead(updated_date) OVER (PARTITION BY store_id ORDER BY updated_date) AS __END_AT
  FROM dim_store_versions
),
fact_lineage AS (
  SELECT s.transaction_id, d.date_id, CAST(s.customer_id AS BIGINT) AS customer_id, p.product_id, st.store_id,
         st.business_key AS store_business_key, s.sales_amount, s.source_file
  FROM silver s
  JOIN (SELECT date_id, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS _day FROM dim_date) d ON d._day = CASE WHEN regexp_full_match(s.transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(split_part(s.transaction_date, '/', 1) || '/' || split_part(s.transaction_date, '/', 2) || '/20' || split_part(s.transaction_date, '/', 3), '%m/%d/%Y')::DATE END
  JOIN (SELECT customer_id FROM dim_customer WHERE __END_AT IS NULL) c ON c.customer_id = s.customer_id
  JOIN (SELECT product_id, sku FROM dim_product WHERE __END_AT IS NULL) p ON p.sku = s.product
  JOIN (SELECT store_id, business_key FROM dim_store WHERE __END_AT IS NULL) st ON st.business_key = s.store
), fact AS (
  SELECT * EXCLUDE (source_file) FROM fact_lineage
), pathed AS (
  SELECT string_split(p.categories, ' > ') AS parts, d.year_month_number, f.sales_amount
  FROM fact f JOIN (SELECT product_id, categories FROM dim_product WHERE __END_AT IS NULL) p USING (product_id) JOIN dim_date d USING (date_id)
), levels AS (
  SELECT *, unnest(range(1, len(parts) + 1)) AS level FROM pathed
)
SELECT array_to_string(parts[1:level], ' > ') AS category, CAST(level AS INTEGER) AS category_level, year_month_number, count(*) AS sale_rows,
       sum(CAST(sales_amount AS DECIMAL(28,6)))::DOUBLE AS sales_amount
FROM levels GROUP BY ALL
