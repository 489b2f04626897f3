-- Newest state of each order line with its order's newest state.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY load_batch DESC, l_partkey DESC NULLS LAST,
         l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST,
         l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST,
         l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST, l_shipinstructs DESC NULLS LAST, l_shipmode DESC NULLS LAST,
         l_comment DESC NULLS LAST) AS rn
  FROM src_lineitem
), o AS (
  SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY load_batch DESC, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST,
         o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST,
         o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST) AS rn
  FROM src_orders
)
SELECT l_orderkey, l_linenumber, sha1(CAST(l_orderkey AS VARCHAR)) AS dim_order_key, sha1(CAST(o_custkey AS VARCHAR)) AS dim_customer_key,
       o_orderdate AS order_date, l_quantity, l_extendedprice, l_extendedprice * (1 - l_discount) AS net_price, l_returnflag, l_linestatus,
       l_shipmode, l_shipdate, CAST(l_receiptdate - l_commitdate AS INTEGER) AS days_late
FROM l LEFT JOIN o ON o_orderkey = l_orderkey AND o.rn = 1 WHERE l.rn = 1
