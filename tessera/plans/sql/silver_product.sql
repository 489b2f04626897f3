-- Product feed rows with a product id.
SELECT * FROM product_feed WHERE product_id IS NOT NULL
