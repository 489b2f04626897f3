-- Newest landed row per order with its tier, without the effective time.
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY load_batch DESC, o_custkey DESC NULLS LAST,
         o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST,
         o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST,
         o_comment DESC NULLS LAST) AS rn
  FROM src_orders WHERE o_orderkey IS NOT NULL)
SELECT sha1(upper(trim(CAST(o_orderkey AS VARCHAR)))) AS dim_order_key, o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority,
       CASE WHEN o_orderpriority IN ('1-URGENT', '2-HIGH') AND o_totalprice >= 225000 THEN 'Tier-1'
            WHEN o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM') AND o_totalprice BETWEEN 120000 AND 225000 THEN 'Tier-2'
            ELSE 'Tier-3' END AS order_priority_tier, load_batch
FROM o WHERE rn = 1
