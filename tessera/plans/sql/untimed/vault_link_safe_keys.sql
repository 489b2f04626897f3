-- Link rows of all orders under separated keys, without load time.
WITH o AS (SELECT o_orderkey, o_custkey FROM src_orders UNION ALL SELECT o_orderkey, o_custkey FROM src_counter_orders)
SELECT sha1(concat(o_orderkey, '|', o_custkey)) AS sha1_lnk_customer_order_key, sha1(concat(o_orderkey, o_custkey)) AS old_link_key,
       (SELECT count(DISTINCT x.o_orderkey) FROM o x WHERE concat(x.o_orderkey, x.o_custkey) = concat(o.o_orderkey, o.o_custkey)) > 1 AS was_shared,
       sha1(CAST(o_orderkey AS VARCHAR)) AS sha1_hub_orderkey, sha1(CAST(o_custkey AS VARCHAR)) AS sha1_hub_custkey, 'Order Source' AS source
FROM o
