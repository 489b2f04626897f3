-- Per customer number, the hub key of each source system that delivers it.
SELECT c_custkey,
       CASE WHEN bool_or(source_system = 'SYS-A') THEN sha1(upper(trim(CAST(c_custkey AS VARCHAR)))) END AS key_a,
       CASE WHEN bool_or(source_system = 'SYS-B') THEN sha1(upper(trim(CAST(c_custkey AS VARCHAR))) || 'B') END AS key_b,
       coalesce(bool_or(source_system = 'SYS-A'), false) AND coalesce(bool_or(source_system = 'SYS-B'), false) AS in_both
FROM src_customer WHERE c_custkey IS NOT NULL GROUP BY c_custkey
