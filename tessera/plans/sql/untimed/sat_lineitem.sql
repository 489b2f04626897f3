-- Order-line satellite rows without load time.
SELECT sha1(upper(trim(CAST(l_orderkey AS VARCHAR))) || upper(trim(CAST(l_linenumber AS VARCHAR)))) AS sha1_hub_lineitem, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstructs, l_shipmode, 'LineItem Source' AS source FROM src_lineitem
