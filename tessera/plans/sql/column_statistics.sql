-- Exact statistics of every sale feed column, compared as text.
SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count, count(DISTINCT transaction_id) AS distinct_count, min(transaction_id) AS min_value, max(transaction_id) AS max_value, CAST(max(length(transaction_id)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_count, min(customer_id) AS min_value, max(customer_id) AS max_value, CAST(max(length(customer_id)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'product' AS column_name, count(*) FILTER (WHERE product IS NULL) AS null_count, count(DISTINCT product) AS distinct_count, min(product) AS min_value, max(product) AS max_value, CAST(max(length(product)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'store' AS column_name, count(*) FILTER (WHERE store IS NULL) AS null_count, count(DISTINCT store) AS distinct_count, min(store) AS min_value, max(store) AS max_value, CAST(max(length(store)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'transaction_date' AS column_name, count(*) FILTER (WHERE transaction_date IS NULL) AS null_count, count(DISTINCT transaction_date) AS distinct_count, min(transaction_date) AS min_value, max(transaction_date) AS max_value, CAST(max(length(transaction_date)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'sales_amount' AS column_name, count(*) FILTER (WHERE sales_amount IS NULL) AS null_count, count(DISTINCT sales_amount) AS distinct_count, min(sales_amount) AS min_value, max(sales_amount) AS max_value, CAST(max(length(sales_amount)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'order_source' AS column_name, count(*) FILTER (WHERE order_source IS NULL) AS null_count, count(DISTINCT order_source) AS distinct_count, min(order_source) AS min_value, max(order_source) AS max_value, CAST(max(length(order_source)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL) AS null_count, count(DISTINCT payment_method) AS distinct_count, min(payment_method) AS min_value, max(payment_method) AS max_value, CAST(max(length(payment_method)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'order_state' AS column_name, count(*) FILTER (WHERE order_state IS NULL) AS null_count, count(DISTINCT order_state) AS distinct_count, min(order_state) AS min_value, max(order_state) AS max_value, CAST(max(length(order_state)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'created_date' AS column_name, count(*) FILTER (WHERE created_date IS NULL) AS null_count, count(DISTINCT created_date) AS distinct_count, min(created_date) AS min_value, max(created_date) AS max_value, CAST(max(length(created_date)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'updated_date' AS column_name, count(*) FILTER (WHERE updated_date IS NULL) AS null_count, count(DISTINCT updated_date) AS distinct_count, min(updated_date) AS min_value, max(updated_date) AS max_value, CAST(max(length(updated_date)) AS INTEGER) AS max_length FROM sale_feed
UNION ALL
SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS null_count, count(DISTINCT source_file) AS distinct_count, min(source_file) AS min_value, max(source_file) AS max_value, CAST(max(length(source_file)) AS INTEGER) AS max_length FROM sale_feed
