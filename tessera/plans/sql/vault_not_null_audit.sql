-- NULL counts of the staged vault columns declared NOT NULL.
WITH c AS (
  SELECT c_custkey, sha1(upper(trim(CAST(c_custkey AS VARCHAR)))) AS sha1_hub_custkey,
         sha1(upper(trim(c_name)) || upper(trim(c_address)) || upper(trim(c_phone)) || upper(trim(c_mktsegment))) AS hash_diff
  FROM src_customer
), o AS (
  SELECT o_orderkey, o_custkey, sha1(upper(trim(CAST(o_orderkey AS VARCHAR)))) AS sha1_hub_orderkey,
         sha1(upper(trim(CAST(o_custkey AS VARCHAR)))) AS sha1_hub_custkey,
         sha1(upper(trim(CAST(o_orderkey AS VARCHAR))) || upper(trim(CAST(o_custkey AS VARCHAR)))) AS sha1_lnk_customer_order_key
  FROM src_orders
)
SELECT 'stage_customer' AS table_name, 'c_custkey' AS column_name, count(*) FILTER (WHERE c_custkey IS NULL) AS null_rows, count(*) AS total_rows FROM c
UNION ALL SELECT 'stage_customer', 'sha1_hub_custkey', count(*) FILTER (WHERE sha1_hub_custkey IS NULL), count(*) FROM c
UNION ALL SELECT 'stage_customer', 'hash_diff', count(*) FILTER (WHERE hash_diff IS NULL), count(*) FROM c
UNION ALL SELECT 'stage_orders', 'o_orderkey', count(*) FILTER (WHERE o_orderkey IS NULL), count(*) FROM o
UNION ALL SELECT 'stage_orders', 'o_custkey', count(*) FILTER (WHERE o_custkey IS NULL), count(*) FROM o
UNION ALL SELECT 'stage_orders', 'sha1_hub_orderkey', count(*) FILTER (WHERE sha1_hub_orderkey IS NULL), count(*) FROM o
UNION ALL SELECT 'stage_orders', 'sha1_hub_custkey', count(*) FILTER (WHERE sha1_hub_custkey IS NULL), count(*) FROM o
UNION ALL SELECT 'stage_orders', 'sha1_lnk_customer_order_key', count(*) FILTER (WHERE sha1_lnk_customer_order_key IS NULL), count(*) FROM o
