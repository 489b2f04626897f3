-- Order-line hub rows without load time.
SELECT sha1(upper(trim(CAST(l_orderkey AS VARCHAR))) || upper(trim(CAST(l_linenumber AS VARCHAR)))) AS sha1_hub_lineitem, sha1(upper(trim(CAST(l_orderkey AS VARCHAR)))) AS sha1_hub_orderkey, l_linenumber, 'LineItem Source' AS source FROM src_lineitem
