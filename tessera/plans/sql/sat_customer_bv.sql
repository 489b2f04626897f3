-- Business-vault customer satellite: customer rows with nation and region names.
SELECT sha1(upper(trim(CAST(c.c_custkey AS VARCHAR)))) AS sha1_hub_custkey, c.c_name, c.c_address,
       c.c_nationkey, c.c_phone, c.c_acctbal, c.c_mktsegment, n.n_name AS nation_name,
       r.r_name AS region_name, 'Customer Source' AS source
FROM src_customer c
LEFT JOIN src_nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN src_region r ON r.r_regionkey = n.n_regionkey
WHERE c.c_custkey IS NOT NULL
