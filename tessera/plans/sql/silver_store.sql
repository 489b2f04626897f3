-- Store feed rows with a business key.
SELECT * FROM store_feed WHERE business_key IS NOT NULL
