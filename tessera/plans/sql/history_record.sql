-- Change rows between consecutive versions 0..4 of the order-line table.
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
),
history AS (
SELECT * FROM (
  SELECT 1 AS version, CASE WHEN b.l_orderkey IS NULL THEN 'insert' WHEN a.l_orderkey IS NULL THEN 'delete'
         WHEN NOT (a.l_partkey IS NOT DISTINCT FROM b.l_partkey AND a.l_suppkey IS NOT DISTINCT FROM b.l_suppkey AND a.l_quantity IS NOT DISTINCT FROM b.l_quantity AND a.l_extendedprice IS NOT DISTINCT FROM b.l_extendedprice AND a.l_discount IS NOT DISTINCT FROM b.l_discount AND a.l_tax IS NOT DISTINCT FROM b.l_tax AND a.l_returnflag IS NOT DISTINCT FROM b.l_returnflag AND a.l_linestatus IS NOT DISTINCT FROM b.l_linestatus AND a.l_shipdate IS NOT DISTINCT FROM b.l_shipdate AND a.l_commitdate IS NOT DISTINCT FROM b.l_commitdate AND a.l_receiptdate IS NOT DISTINCT FROM b.l_receiptdate AND a.l_shipinstructs IS NOT DISTINCT FROM b.l_shipinstructs AND a.l_shipmode IS NOT DISTINCT FROM b.l_shipmode AND a.l_comment IS NOT DISTINCT FROM b.l_comment) THEN 'update' END AS operation, coalesce(a.l_orderkey, b.l_orderkey) AS l_orderkey, CASE WHEN a.l_orderkey IS NULL THEN b.l_partkey ELSE a.l_partkey END AS l_partkey, CASE WHEN a.l_orderkey IS NULL THEN b.l_suppkey ELSE a.l_suppkey END AS l_suppkey, coalesce(a.l_linenumber, b.l_linenumber) AS l_linenumber, CASE WHEN a.l_orderkey IS NULL THEN b.l_quantity ELSE a.l_quantity END AS l_quantity, CASE WHEN a.l_orderkey IS NULL THEN b.l_extendedprice ELSE a.l_extendedprice END AS l_extendedprice, CASE WHEN a.l_orderkey IS NULL THEN b.l_discount ELSE a.l_discount END AS l_discount, CASE WHEN a.l_orderkey IS NULL THEN b.l_tax ELSE a.l_tax END AS l_tax, CASE WHEN a.l_orderkey IS NULL THEN b.l_returnflag ELSE a.l_returnflag END AS l_returnflag, CASE WHEN a.l_orderkey IS NULL THEN b.l_linestatus ELSE a.l_linestatus END AS l_linestatus, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipdate ELSE a.l_shipdate END AS l_shipdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_commitdate ELSE a.l_commitdate END AS l_commitdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_receiptdate ELSE a.l_receiptdate END AS l_receiptdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipinstructs ELSE a.l_shipinstructs END AS l_shipinstructs, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipmode ELSE a.l_shipmode END AS l_shipmode, CASE WHEN a.l_orderkey IS NULL THEN b.l_comment ELSE a.l_comment END AS l_comment
  FROM v1 a FULL OUTER JOIN (SELECT * FROM v1 WHERE false) b ON a.l_orderkey = b.l_orderkey AND a.l_linenumber = b.l_linenumber
) WHERE operation IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 2 AS version, CASE WHEN b.l_orderkey IS NULL THEN 'insert' WHEN a.l_orderkey IS NULL THEN 'delete'
         WHEN NOT (a.l_partkey IS NOT DISTINCT FROM b.l_partkey AND a.l_suppkey IS NOT DISTINCT FROM b.l_suppkey AND a.l_quantity IS NOT DISTINCT FROM b.l_quantity AND a.l_extendedprice IS NOT DISTINCT FROM b.l_extendedprice AND a.l_discount IS NOT DISTINCT FROM b.l_discount AND a.l_tax IS NOT DISTINCT FROM b.l_tax AND a.l_returnflag IS NOT DISTINCT FROM b.l_returnflag AND a.l_linestatus IS NOT DISTINCT FROM b.l_linestatus AND a.l_shipdate IS NOT DISTINCT FROM b.l_shipdate AND a.l_commitdate IS NOT DISTINCT FROM b.l_commitdate AND a.l_receiptdate IS NOT DISTINCT FROM b.l_receiptdate AND a.l_shipinstructs IS NOT DISTINCT FROM b.l_shipinstructs AND a.l_shipmode IS NOT DISTINCT FROM b.l_shipmode AND a.l_comment IS NOT DISTINCT FROM b.l_comment) THEN 'update' END AS operation, coalesce(a.l_orderkey, b.l_orderkey) AS l_orderkey, CASE WHEN a.l_orderkey IS NULL THEN b.l_partkey ELSE a.l_partkey END AS l_partkey, CASE WHEN a.l_orderkey IS NULL THEN b.l_suppkey ELSE a.l_suppkey END AS l_suppkey, coalesce(a.l_linenumber, b.l_linenumber) AS l_linenumber, CASE WHEN a.l_orderkey IS NULL THEN b.l_quantity ELSE a.l_quantity END AS l_quantity, CASE WHEN a.l_orderkey IS NULL THEN b.l_extendedprice ELSE a.l_extendedprice END AS l_extendedprice, CASE WHEN a.l_orderkey IS NULL THEN b.l_discount ELSE a.l_discount END AS l_discount, CASE WHEN a.l_orderkey IS NULL THEN b.l_tax ELSE a.l_tax END AS l_tax, CASE WHEN a.l_orderkey IS NULL THEN b.l_returnflag ELSE a.l_returnflag END AS l_returnflag, CASE WHEN a.l_orderkey IS NULL THEN b.l_linestatus ELSE a.l_linestatus END AS l_linestatus, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipdate ELSE a.l_shipdate END AS l_shipdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_commitdate ELSE a.l_commitdate END AS l_commitdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_receiptdate ELSE a.l_receiptdate END AS l_receiptdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipinstructs ELSE a.l_shipinstructs END AS l_shipinstructs, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipmode ELSE a.l_shipmode END AS l_shipmode, CASE WHEN a.l_orderkey IS NULL THEN b.l_comment ELSE a.l_comment END AS l_comment
  FROM v2 a FULL OUTER JOIN v1 b ON a.l_orderkey = b.l_orderkey AND a.l_linenumber = b.l_linenumber
) WHERE operation IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 3 AS version, CASE WHEN b.l_orderkey IS NULL THEN 'insert' WHEN a.l_orderkey IS NULL THEN 'delete'
         WHEN NOT (a.l_partkey IS NOT DISTINCT FROM b.l_partkey AND a.l_suppkey IS NOT DISTINCT FROM b.l_suppkey AND a.l_quantity IS NOT DISTINCT FROM b.l_quantity AND a.l_extendedprice IS NOT DISTINCT FROM b.l_extendedprice AND a.l_discount IS NOT DISTINCT FROM b.l_discount AND a.l_tax IS NOT DISTINCT FROM b.l_tax AND a.l_returnflag IS NOT DISTINCT FROM b.l_returnflag AND a.l_linestatus IS NOT DISTINCT FROM b.l_linestatus AND a.l_shipdate IS NOT DISTINCT FROM b.l_shipdate AND a.l_commitdate IS NOT DISTINCT FROM b.l_commitdate AND a.l_receiptdate IS NOT DISTINCT FROM b.l_receiptdate AND a.l_shipinstructs IS NOT DISTINCT FROM b.l_shipinstructs AND a.l_shipmode IS NOT DISTINCT FROM b.l_shipmode AND a.l_comment IS NOT DISTINCT FROM b.l_comment) THEN 'update' END AS operation, coalesce(a.l_orderkey, b.l_orderkey) AS l_orderkey, CASE WHEN a.l_orderkey IS NULL THEN b.l_partkey ELSE a.l_partkey END AS l_partkey, CASE WHEN a.l_orderkey IS NULL THEN b.l_suppkey ELSE a.l_suppkey END AS l_suppkey, coalesce(a.l_linenumber, b.l_linenumber) AS l_linenumber, CASE WHEN a.l_orderkey IS NULL THEN b.l_quantity ELSE a.l_quantity END AS l_quantity, CASE WHEN a.l_orderkey IS NULL THEN b.l_extendedprice ELSE a.l_extendedprice END AS l_extendedprice, CASE WHEN a.l_orderkey IS NULL THEN b.l_discount ELSE a.l_discount END AS l_discount, CASE WHEN a.l_orderkey IS NULL THEN b.l_tax ELSE a.l_tax END AS l_tax, CASE WHEN a.l_orderkey IS NULL THEN b.l_returnflag ELSE a.l_returnflag END AS l_returnflag, CASE WHEN a.l_orderkey IS NULL THEN b.l_linestatus ELSE a.l_linestatus END AS l_linestatus, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipdate ELSE a.l_shipdate END AS l_shipdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_commitdate ELSE a.l_commitdate END AS l_commitdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_receiptdate ELSE a.l_receiptdate END AS l_receiptdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipinstructs ELSE a.l_shipinstructs END AS l_shipinstructs, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipmode ELSE a.l_shipmode END AS l_shipmode, CASE WHEN a.l_orderkey IS NULL THEN b.l_comment ELSE a.l_comment END AS l_comment
  FROM v3 a FULL OUTER JOIN v2 b ON a.l_orderkey = b.l_orderkey AND a.l_linenumber = b.l_linenumber
) WHERE operation IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 4 AS version, CASE WHEN b.l_orderkey IS NULL THEN 'insert' WHEN a.l_orderkey IS NULL THEN 'delete'
         WHEN NOT (a.l_partkey IS NOT DISTINCT FROM b.l_partkey AND a.l_suppkey IS NOT DISTINCT FROM b.l_suppkey AND a.l_quantity IS NOT DISTINCT FROM b.l_quantity AND a.l_extendedprice IS NOT DISTINCT FROM b.l_extendedprice AND a.l_discount IS NOT DISTINCT FROM b.l_discount AND a.l_tax IS NOT DISTINCT FROM b.l_tax AND a.l_returnflag IS NOT DISTINCT FROM b.l_returnflag AND a.l_linestatus IS NOT DISTINCT FROM b.l_linestatus AND a.l_shipdate IS NOT DISTINCT FROM b.l_shipdate AND a.l_commitdate IS NOT DISTINCT FROM b.l_commitdate AND a.l_receiptdate IS NOT DISTINCT FROM b.l_receiptdate AND a.l_shipinstructs IS NOT DISTINCT FROM b.l_shipinstructs AND a.l_shipmode IS NOT DISTINCT FROM b.l_shipmode AND a.l_comment IS NOT DISTINCT FROM b.l_comment) THEN 'update' END AS operation, coalesce(a.l_orderkey, b.l_orderkey) AS l_orderkey, CASE WHEN a.l_orderkey IS NULL THEN b.l_partkey ELSE a.l_partkey END AS l_partkey, CASE WHEN a.l_orderkey IS NULL THEN b.l_suppkey ELSE a.l_suppkey END AS l_suppkey, coalesce(a.l_linenumber, b.l_linenumber) AS l_linenumber, CASE WHEN a.l_orderkey IS NULL THEN b.l_quantity ELSE a.l_quantity END AS l_quantity, CASE WHEN a.l_orderkey IS NULL THEN b.l_extendedprice ELSE a.l_extendedprice END AS l_extendedprice, CASE WHEN a.l_orderkey IS NULL THEN b.l_discount ELSE a.l_discount END AS l_discount, CASE WHEN a.l_orderkey IS NULL THEN b.l_tax ELSE a.l_tax END AS l_tax, CASE WHEN a.l_orderkey IS NULL THEN b.l_returnflag ELSE a.l_returnflag END AS l_returnflag, CASE WHEN a.l_orderkey IS NULL THEN b.l_linestatus ELSE a.l_linestatus END AS l_linestatus, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipdate ELSE a.l_shipdate END AS l_shipdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_commitdate ELSE a.l_commitdate END AS l_commitdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_receiptdate ELSE a.l_receiptdate END AS l_receiptdate, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipinstructs ELSE a.l_shipinstructs END AS l_shipinstructs, CASE WHEN a.l_orderkey IS NULL THEN b.l_shipmode ELSE a.l_shipmode END AS l_shipmode, CASE WHEN a.l_orderkey IS NULL THEN b.l_comment ELSE a.l_comment END AS l_comment
  FROM v4 a FULL OUTER JOIN v3 b ON a.l_orderkey = b.l_orderkey AND a.l_linenumber = b.l_linenumber
) WHERE operation IS NOT NULL
)
SELECT * FROM history
