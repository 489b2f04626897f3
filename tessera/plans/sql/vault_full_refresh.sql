-- Rows and distinct first-column values of every table the vault job writes.
WITH fco AS (
-- link row times the matching order-dimension and customer-dimension rows.
WITH c AS (
  SELECT sha1(upper(trim(CAST(c_custkey AS VARCHAR)))) AS k, c_nationkey
  FROM src_customer WHERE c_custkey IS NOT NULL
), dim_c AS (
  SELECT h.k AS dim_customer_key, s.c_nationkey FROM c h JOIN c s ON h.k = s.k
), o AS (
  SELECT sha1(upper(trim(CAST(o_orderkey AS VARCHAR)))) AS ok,
         sha1(upper(trim(CAST(o_custkey AS VARCHAR)))) AS ck, o_totalprice, o_orderdate
  FROM src_orders
), dim_o AS (
  SELECT h.ok AS dim_order_key, s.o_totalprice, s.o_orderdate FROM o h JOIN o s ON h.ok = s.ok
)
SELECT dc.dim_customer_key, od.dim_order_key, n.n_nationkey AS dim_nation_key,
       r.r_regionkey AS dim_region_key, od.o_totalprice AS total_price, od.o_orderdate AS order_date
FROM o l
JOIN dim_o od ON od.dim_order_key = l.ok
JOIN dim_c dc ON dc.dim_customer_key = l.ck
LEFT JOIN src_nation n ON n.n_nationkey = dc.c_nationkey
LEFT JOIN src_region r ON r.r_regionkey = n.n_regionkey
)
SELECT 'raw_customer' AS table_name, count(*) AS row_count, count(DISTINCT c_custkey) AS distinct_keys FROM src_customer
UNION ALL SELECT 'raw_orders', count(*), count(DISTINCT o_orderkey) FROM src_orders
UNION ALL SELECT 'raw_lineitem', count(*), count(DISTINCT l_orderkey) FROM src_lineitem
UNION ALL SELECT 'raw_nation', count(*), count(DISTINCT n_nationkey) FROM src_nation
UNION ALL SELECT 'raw_region', count(*), count(DISTINCT r_regionkey) FROM src_region
UNION ALL SELECT 'hub_customer', count(*), count(DISTINCT sha1(upper(trim(CAST(c_custkey AS VARCHAR))))) FROM src_customer WHERE c_custkey IS NOT NULL
UNION ALL SELECT 'hub_orders', count(*), count(DISTINCT sha1(upper(trim(CAST(o_orderkey AS VARCHAR))))) FROM src_orders
UNION ALL SELECT 'hub_lineitem', count(*), count(DISTINCT sha1(upper(trim(CAST(l_orderkey AS VARCHAR))) || upper(trim(CAST(l_linenumber AS VARCHAR))))) FROM src_lineitem
UNION ALL SELECT 'lnk_customer_orders', count(*), count(DISTINCT sha1(upper(trim(CAST(o_orderkey AS VARCHAR))) || upper(trim(CAST(o_custkey AS VARCHAR))))) FROM src_orders
UNION ALL SELECT 'sat_customer', count(*), count(DISTINCT sha1(upper(trim(CAST(c_custkey AS VARCHAR))))) FROM src_customer WHERE c_custkey IS NOT NULL
UNION ALL SELECT 'sat_orders', count(*), count(DISTINCT sha1(upper(trim(CAST(o_orderkey AS VARCHAR))))) FROM src_orders
UNION ALL SELECT 'sat_lineitem', count(*), count(DISTINCT sha1(upper(trim(CAST(l_orderkey AS VARCHAR))) || upper(trim(CAST(l_linenumber AS VARCHAR))))) FROM src_lineitem
UNION ALL SELECT 'ref_region', count(*), count(DISTINCT r_regionkey) FROM src_region
UNION ALL SELECT 'ref_nation', count(*), count(DISTINCT n_nationkey) FROM src_nation
UNION ALL SELECT 'sat_orders_bv', count(*), count(DISTINCT sha1(upper(trim(CAST(o_orderkey AS VARCHAR))))) FROM src_orders
UNION ALL SELECT 'fact_customer_orders', count(*), count(DISTINCT dim_customer_key) FROM fco
