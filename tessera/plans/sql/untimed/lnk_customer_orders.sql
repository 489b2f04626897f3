-- Link rows without load time.
SELECT sha1(upper(trim(CAST(o_orderkey AS VARCHAR))) || upper(trim(CAST(o_custkey AS VARCHAR)))) AS sha1_lnk_customer_order_key, sha1(upper(trim(CAST(o_orderkey AS VARCHAR)))) AS sha1_hub_orderkey, sha1(upper(trim(CAST(o_custkey AS VARCHAR)))) AS sha1_hub_custkey, 'Order Source' AS source FROM src_orders
