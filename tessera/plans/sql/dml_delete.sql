-- Order-line table version 3: returned AIR lines deleted.
WITH v1 AS (
  SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstructs, l_shipmode, l_comment FROM src_lineitem WHERE load_batch = 1 QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST, l_shipinstructs DESC NULLS LAST, l_shipmode DESC NULLS LAST, l_comment DESC NULLS LAST) = 1
), v2 AS (
  SELECT * REPLACE (CASE WHEN l_shipmode = 'MAIL' THEN CAST(0 AS DECIMAL(18,2)) ELSE l_discount END AS l_discount) FROM v1
), v3 AS (
  SELECT * FROM v2 WHERE NOT coalesce(l_returnflag = 'R' AND l_shipmode = 'AIR', false)
), b2 AS (
  SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstructs, l_shipmode, l_comment FROM src_lineitem WHERE load_batch = 2 QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST, l_shipinstructs DESC NULLS LAST, l_shipmode DESC NULLS LAST, l_comment DESC NULLS LAST) = 1
), v4 AS (
  SELECT t.* REPLACE (CASE WHEN s.l_orderkey IS NOT NULL THEN s.l_linestatus ELSE t.l_linestatus END AS l_linestatus)
  FROM v3 t LEFT JOIN b2 s ON s.l_orderkey = t.l_orderkey AND s.l_linenumber = t.l_linenumber
)
SELECT * FROM v3
