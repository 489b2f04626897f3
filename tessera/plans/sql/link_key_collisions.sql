-- Link keys shared by several distinct (order, customer) pairs.
WITH p AS (
  SELECT DISTINCT o_orderkey, o_custkey,
         sha1(upper(trim(CAST(o_orderkey AS VARCHAR))) || upper(trim(CAST(o_custkey AS VARCHAR)))) AS k,
         sha1(upper(trim(CAST(o_orderkey AS VARCHAR))) || '|' || upper(trim(CAST(o_custkey AS VARCHAR)))) AS safe
  FROM src_orders
)
SELECT k AS sha1_lnk_customer_order_key, count(*) AS pair_count,
       list(CAST(o_orderkey AS VARCHAR) || '|' || CAST(o_custkey AS VARCHAR) ORDER BY o_orderkey, o_custkey) AS pairs,
       count(DISTINCT safe) = count(*) AS safe_keys_distinct
FROM p GROUP BY k HAVING count(*) > 1
