-- Customer satellite rows without load time.
SELECT sha1(upper(trim(CAST(c_custkey AS VARCHAR)))) AS sha1_hub_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, sha1(upper(trim(CAST(c_name AS VARCHAR))) || upper(trim(CAST(c_address AS VARCHAR))) || upper(trim(CAST(c_phone AS VARCHAR))) || upper(trim(CAST(c_mktsegment AS VARCHAR)))) AS hash_diff, 'Customer Source' AS source FROM src_customer WHERE c_custkey IS NOT NULL
