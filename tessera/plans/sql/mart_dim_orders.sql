-- Mart order dimension: each order hub row paired with each business-satellite row of its key.
WITH o AS (
  SELECT sha1(upper(trim(CAST(o_orderkey AS VARCHAR)))) AS k, * FROM src_orders
)
SELECT h.k AS dim_order_key, s.k AS sha1_hub_orderkey, s.o_orderstatus, s.o_totalprice,
       s.o_orderdate, s.o_orderpriority, s.o_clerk, s.o_shippriority,
       CASE WHEN s.o_orderpriority IN ('1-URGENT', '2-HIGH') AND s.o_totalprice >= 225000 THEN 'Tier-1'
            WHEN s.o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM')
                 AND s.o_totalprice BETWEEN 120000 AND 225000 THEN 'Tier-2'
            ELSE 'Tier-3' END AS order_priority_tier,
       'Order Source' AS source
FROM o h JOIN o s ON h.k = s.k
