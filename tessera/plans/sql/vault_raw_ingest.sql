-- Rows landed and rows with a NULL first column, per raw table and load batch.
SELECT 'raw_customer' AS table_name, load_batch, count(*) AS landed_rows, count(*) FILTER (WHERE c_custkey IS NULL) AS null_key_rows FROM src_customer GROUP BY load_batch
UNION ALL SELECT 'raw_orders', load_batch, count(*), count(*) FILTER (WHERE o_orderkey IS NULL) FROM src_orders GROUP BY load_batch
UNION ALL SELECT 'raw_lineitem', load_batch, count(*), count(*) FILTER (WHERE l_orderkey IS NULL) FROM src_lineitem GROUP BY load_batch
UNION ALL SELECT 'raw_nation', 1, count(*), count(*) FILTER (WHERE n_nationkey IS NULL) FROM src_nation
UNION ALL SELECT 'raw_region', 1, count(*), count(*) FILTER (WHERE r_regionkey IS NULL) FROM src_region
