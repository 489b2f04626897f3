-- Order hub rows without load time.
SELECT sha1(upper(trim(CAST(o_orderkey AS VARCHAR)))) AS sha1_hub_orderkey, o_orderkey, 'Order Source' AS source FROM src_orders
