-- Mart customer dimension without the effective time.
WITH c AS (SELECT sha1(upper(trim(CAST(c_custkey AS VARCHAR)))) AS k, * FROM src_customer WHERE c_custkey IS NOT NULL)
SELECT h.k AS dim_customer_key, 'Customer Source' AS source, s.c_name, s.c_address, s.c_phone, s.c_acctbal, s.c_mktsegment,
       s.c_nationkey, n.n_name AS nation_name, r.r_name AS region_name
FROM c h JOIN c s ON h.k = s.k LEFT JOIN src_nation n ON n.n_nationkey = s.c_nationkey LEFT JOIN src_region r ON r.r_regionkey = n.n_regionkey
