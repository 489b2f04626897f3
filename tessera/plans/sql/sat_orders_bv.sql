-- Business-vault order satellite: one row per source order row with its tier.
SELECT sha1(upper(trim(CAST(o_orderkey AS VARCHAR)))) AS sha1_hub_orderkey, o_orderstatus,
       o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority,
       CASE WHEN o_orderpriority IN ('1-URGENT', '2-HIGH') AND o_totalprice >= 225000 THEN 'Tier-1'
            WHEN o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM')
                 AND o_totalprice BETWEEN 120000 AND 225000 THEN 'Tier-2'
            ELSE 'Tier-3' END AS order_priority_tier,
       'Order Source' AS source
FROM src_orders
