-- Unique customer hub: first batch per key.
SELECT sha1(upper(trim(CAST(c_custkey AS VARCHAR)))) AS sha1_hub_custkey, c_custkey, min(load_batch) AS first_load_batch, 'Customer Source' AS source FROM src_customer WHERE c_custkey IS NOT NULL GROUP BY c_custkey
