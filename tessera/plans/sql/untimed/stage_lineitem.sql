-- Staged order lines without their load time.
SELECT sha1(upper(trim(CAST(l_orderkey AS VARCHAR))) || upper(trim(CAST(l_linenumber AS VARCHAR)))) AS sha1_hub_lineitem, sha1(upper(trim(CAST(l_orderkey AS VARCHAR)))) AS sha1_hub_orderkey, 'LineItem Source' AS source, l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstructs, l_shipmode, l_comment FROM src_lineitem
