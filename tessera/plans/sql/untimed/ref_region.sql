-- Region reference rows without load time.
SELECT r_regionkey, r_name, 'Region Source' AS source FROM src_region
