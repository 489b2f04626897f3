-- Two-source customer union, de-duplicated within each batch.
SELECT * EXCLUDE (load_batch) FROM (SELECT DISTINCT
  CASE WHEN source_system = 'SYS-B' THEN sha1(upper(trim(CAST(c_custkey AS VARCHAR))) || 'B') ELSE sha1(upper(trim(CAST(c_custkey AS VARCHAR)))) END AS sha1_hub_custkey,
  sha1(upper(trim(CAST(c_name AS VARCHAR))) || upper(trim(CAST(c_address AS VARCHAR))) || upper(trim(CAST(c_phone AS VARCHAR))) || upper(trim(CAST(c_mktsegment AS VARCHAR)))) AS hash_diff, CASE WHEN source_system = 'SYS-B' THEN 'Customer Source B' ELSE 'Customer Source A' END AS source,
  c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment, load_batch
FROM src_customer WHERE source_system IN ('SYS-A', 'SYS-B'))
