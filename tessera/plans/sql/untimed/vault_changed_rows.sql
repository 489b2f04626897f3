-- Customer rows whose fingerprint changed from the key's previous row.
WITH d AS (SELECT DISTINCT * FROM src_customer WHERE c_custkey IS NOT NULL),
s AS (SELECT *, sha1(upper(trim(CAST(c_custkey AS VARCHAR)))) AS k, sha1(upper(trim(CAST(c_name AS VARCHAR))) || upper(trim(CAST(c_address AS VARCHAR))) || upper(trim(CAST(c_phone AS VARCHAR))) || upper(trim(CAST(c_mktsegment AS VARCHAR)))) AS hash_diff FROM d),
o AS (SELECT *, lag(hash_diff) OVER w AS prev, row_number() OVER w AS rn FROM s
      WINDOW w AS (PARTITION BY k ORDER BY load_batch, source_system NULLS FIRST, c_custkey NULLS FIRST, c_name NULLS FIRST,
                   c_address NULLS FIRST, c_nationkey NULLS FIRST, c_phone NULLS FIRST, c_acctbal NULLS FIRST,
                   c_mktsegment NULLS FIRST, c_comment NULLS FIRST))
SELECT k AS sha1_hub_custkey, c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, hash_diff,
       load_batch, 'Customer Source' AS source
FROM o WHERE rn = 1 OR hash_diff IS DISTINCT FROM prev
