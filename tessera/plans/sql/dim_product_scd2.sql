-- Product SCD2 dimension.
WITH dim_product_versions AS (
  SELECT product_id, type, sku, name, published, is_featured, visibility_in_catalog, short_description, description, weight_lbs, created_date, updated_date, length_in, width_in, height_in, sale_price, regular_price, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, updated_date ORDER BY source_file DESC, sku DESC NULLS LAST, type DESC NULLS LAST, name DESC NULLS LAST, published DESC NULLS LAST, is_featured DESC NULLS LAST, visibility_in_catalog DESC NULLS LAST, short_description DESC NULLS LAST, description DESC NULLS LAST, weight_lbs DESC NULLS LAST, created_date DESC NULLS LAST, length_in DESC NULLS LAST, width_in DESC NULLS LAST, height_in DESC NULLS LAST, sale_price DESC NULLS LAST, regular_price DESC NULLS LAST, categories DESC NULLS LAST) AS _rn
    FROM product_feed WHERE product_id IS NOT NULL AND updated_date IS NOT NULL
  ) WHERE _rn = 1
), dim_product AS (
  SELECT product_id, type, sku, name, published, is_featured, visibility_in_catalog, short_description, description, weight_lbs, created_date, updated_date, length_in, width_in, height_in, sale_price, regular_price, categories, updated_date AS __START_AT,
         lead(updated_date) OVER (PARTITION BY product_id ORDER BY updated_date) AS __END_AT
  FROM dim_product_versions
)
SELECT * FROM dim_product
