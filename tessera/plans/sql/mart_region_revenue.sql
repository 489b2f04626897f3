-- Revenue per nation, month and priority tier; each order and customer in its newest state.
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY load_batch DESC, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST,
         o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST,
         o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST) AS rn
  FROM src_orders WHERE o_orderkey IS NOT NULL
), c AS (
  SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY load_batch DESC, source_system DESC NULLS LAST, c_name DESC NULLS LAST,
         c_address DESC NULLS LAST, c_nationkey DESC NULLS LAST, c_phone DESC NULLS LAST, c_acctbal DESC NULLS LAST,
         c_mktsegment DESC NULLS LAST, c_comment DESC NULLS LAST) AS rn
  FROM src_customer WHERE c_custkey IS NOT NULL
)
SELECT n_regionkey AS dim_region_key, r_name AS region_name, n_nationkey AS dim_nation_key, n_name AS nation_name,
       CAST(year(o_orderdate) * 100 + month(o_orderdate) AS INTEGER) AS order_month,
       CASE WHEN o_orderpriority IN ('1-URGENT', '2-HIGH') AND o_totalprice >= 225000 THEN 'Tier-1'
            WHEN o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM') AND o_totalprice BETWEEN 120000 AND 225000 THEN 'Tier-2'
            ELSE 'Tier-3' END AS order_priority_tier,
       count(*) AS order_count, count(DISTINCT o_custkey) AS customer_count, CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS total_price
FROM o JOIN c ON c.c_custkey = o.o_custkey AND c.rn = 1
LEFT JOIN src_nation ON n_nationkey = c_nationkey LEFT JOIN src_region ON r_regionkey = n_regionkey
WHERE o.rn = 1 GROUP BY ALL
