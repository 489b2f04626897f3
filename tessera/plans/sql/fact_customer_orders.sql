-- Mart fact of customer orders, computed straight from the sources: every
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
