-- Order satellite rows without load time.
SELECT sha1(upper(trim(CAST(o_orderkey AS VARCHAR)))) AS sha1_hub_orderkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, 'Order Source' AS source FROM src_orders
