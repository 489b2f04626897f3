-- Customer hub rows without load time.
SELECT sha1(upper(trim(CAST(c_custkey AS VARCHAR)))) AS sha1_hub_custkey, c_custkey, 'Customer Source' AS source FROM src_customer WHERE c_custkey IS NOT NULL
