-- Customer feed rows with a customer id.
SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
