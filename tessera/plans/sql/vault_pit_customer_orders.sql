-- For every load and each order landed by then: the newest landings of the order and of its customer.
WITH loads AS (SELECT load_batch AS s FROM src_orders UNION SELECT load_batch FROM src_customer)
SELECT s AS snapshot_batch, sha1(CAST(o_orderkey AS VARCHAR)) AS sha1_hub_orderkey, sha1(CAST(o_custkey AS VARCHAR)) AS sha1_hub_custkey,
       (SELECT max(load_batch) FROM src_orders x WHERE x.o_orderkey = p.o_orderkey AND x.load_batch <= p.s) AS order_load_batch,
       (SELECT max(load_batch) FROM src_customer x WHERE x.c_custkey = p.o_custkey AND x.load_batch <= p.s) AS customer_load_batch
FROM (SELECT DISTINCT s, o_orderkey, o_custkey FROM src_orders JOIN loads ON load_batch <= s) p
