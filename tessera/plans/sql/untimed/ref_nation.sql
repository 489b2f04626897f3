-- Nation reference rows without load time.
SELECT n_nationkey, n_name, n_regionkey, 'Nation Source' AS source FROM src_nation
