-- Rows and distinct rows per delivery file of each feed.
SELECT 'customer' AS feed, source_file, try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE AS delivery_date,
       count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed i WHERE i.source_file = o.source_file)) AS distinct_rows
FROM customer_feed o GROUP BY source_file
UNION ALL
SELECT 'sale' AS feed, source_file, try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE AS delivery_date,
       count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_feed i WHERE i.source_file = o.source_file)) AS distinct_rows
FROM sale_feed o GROUP BY source_file
UNION ALL
SELECT 'product' AS feed, source_file, try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE AS delivery_date,
       count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_feed i WHERE i.source_file = o.source_file)) AS distinct_rows
FROM product_feed o GROUP BY source_file
UNION ALL
SELECT 'store' AS feed, source_file, try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE AS delivery_date,
       count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM store_feed i WHERE i.source_file = o.source_file)) AS distinct_rows
FROM store_feed o GROUP BY source_file
UNION ALL
SELECT 'calendar' AS feed, source_file, try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE AS delivery_date,
       count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar_feed i WHERE i.source_file = o.source_file)) AS distinct_rows
FROM calendar_feed o GROUP BY source_file
