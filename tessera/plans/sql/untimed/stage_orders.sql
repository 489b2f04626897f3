-- Staged orders without their load time.
SELECT sha1(upper(trim(CAST(o_orderkey AS VARCHAR)))) AS sha1_hub_orderkey, sha1(upper(trim(CAST(o_orderkey AS VARCHAR))) || upper(trim(CAST(o_custkey AS VARCHAR)))) AS sha1_lnk_customer_order_key, sha1(upper(trim(CAST(o_custkey AS VARCHAR)))) AS sha1_hub_custkey, sha1(upper(trim(CAST(o_orderstatus AS VARCHAR))) || upper(trim(CAST(o_totalprice AS VARCHAR))) || upper(trim(CAST(o_orderpriority AS VARCHAR))) || upper(trim(CAST(o_shippriority AS VARCHAR)))) AS hash_diff, 'Order Source' AS source, o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment FROM src_orders
