-- NULL and duplicate natural keys and exact repeats per raw feed.
SELECT 'customer_feed' AS table_name,
       (SELECT count(*) FROM customer_feed WHERE customer_id IS NULL OR updated_date IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT customer_id, updated_date FROM customer_feed WHERE NOT (customer_id IS NULL OR updated_date IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customer_feed WHERE NOT (customer_id IS NULL OR updated_date IS NULL) GROUP BY customer_id, updated_date HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM customer_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed)) AS exact_repeat_rows
UNION ALL
SELECT 'sale_feed' AS table_name,
       (SELECT count(*) FROM sale_feed WHERE transaction_id IS NULL OR updated_date IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT transaction_id, updated_date FROM sale_feed WHERE NOT (transaction_id IS NULL OR updated_date IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sale_feed WHERE NOT (transaction_id IS NULL OR updated_date IS NULL) GROUP BY transaction_id, updated_date HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM sale_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_feed)) AS exact_repeat_rows
UNION ALL
SELECT 'product_feed' AS table_name,
       (SELECT count(*) FROM product_feed WHERE product_id IS NULL OR updated_date IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT product_id, updated_date FROM product_feed WHERE NOT (product_id IS NULL OR updated_date IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM product_feed WHERE NOT (product_id IS NULL OR updated_date IS NULL) GROUP BY product_id, updated_date HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM product_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_feed)) AS exact_repeat_rows
UNION ALL
SELECT 'store_feed' AS table_name,
       (SELECT count(*) FROM store_feed WHERE store_id IS NULL OR updated_date IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT store_id, updated_date FROM store_feed WHERE NOT (store_id IS NULL OR updated_date IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM store_feed WHERE NOT (store_id IS NULL OR updated_date IS NULL) GROUP BY store_id, updated_date HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM store_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_feed)) AS exact_repeat_rows
UNION ALL
SELECT 'calendar_feed' AS table_name,
       (SELECT count(*) FROM calendar_feed WHERE date_id IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT date_id FROM calendar_feed WHERE NOT (date_id IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM calendar_feed WHERE NOT (date_id IS NULL) GROUP BY date_id HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM calendar_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar_feed)) AS exact_repeat_rows
UNION ALL
SELECT 'src_customer' AS table_name,
       (SELECT count(*) FROM src_customer WHERE c_custkey IS NULL OR load_batch IS NULL OR source_system IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT c_custkey, load_batch, source_system FROM src_customer WHERE NOT (c_custkey IS NULL OR load_batch IS NULL OR source_system IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM src_customer WHERE NOT (c_custkey IS NULL OR load_batch IS NULL OR source_system IS NULL) GROUP BY c_custkey, load_batch, source_system HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM src_customer) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_customer)) AS exact_repeat_rows
UNION ALL
SELECT 'src_orders' AS table_name,
       (SELECT count(*) FROM src_orders WHERE o_orderkey IS NULL OR load_batch IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT o_orderkey, load_batch FROM src_orders WHERE NOT (o_orderkey IS NULL OR load_batch IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM src_orders WHERE NOT (o_orderkey IS NULL OR load_batch IS NULL) GROUP BY o_orderkey, load_batch HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM src_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_orders)) AS exact_repeat_rows
UNION ALL
SELECT 'src_lineitem' AS table_name,
       (SELECT count(*) FROM src_lineitem WHERE l_orderkey IS NULL OR l_linenumber IS NULL OR load_batch IS NULL) AS null_key_rows,
       (SELECT count(*) FROM (SELECT l_orderkey, l_linenumber, load_batch FROM src_lineitem WHERE NOT (l_orderkey IS NULL OR l_linenumber IS NULL OR load_batch IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM src_lineitem WHERE NOT (l_orderkey IS NULL OR l_linenumber IS NULL OR load_batch IS NULL) GROUP BY l_orderkey, l_linenumber, load_batch HAVING count(*) > 1)) AS duplicate_rows,
       (SELECT count(*) FROM src_lineitem) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_lineitem)) AS exact_repeat_rows
