-- Newest landed row per customer with geography, without the effective time.
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY load_batch DESC, source_system DESC NULLS LAST, c_name DESC NULLS LAST,
         c_address DESC NULLS LAST, c_nationkey DESC NULLS LAST, c_phone DESC NULLS LAST, c_acctbal DESC NULLS LAST,
         c_mktsegment DESC NULLS LAST, c_comment DESC NULLS LAST) AS rn
  FROM src_customer WHERE c_custkey IS NOT NULL)
SELECT sha1(upper(trim(CAST(c_custkey AS VARCHAR)))) AS dim_customer_key, c.c_custkey, c.c_name, c.c_address, c.c_phone, c.c_acctbal, c.c_mktsegment, c.c_nationkey,
       n.n_name AS nation_name, r.r_name AS region_name
FROM c LEFT JOIN src_nation n ON n.n_nationkey = c.c_nationkey LEFT JOIN src_region r ON r.r_regionkey = n.n_regionkey WHERE rn = 1
