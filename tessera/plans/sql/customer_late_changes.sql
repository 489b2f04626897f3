-- Customer changes delivered after a newer change had been delivered.
WITH r AS (
  SELECT DISTINCT customer_id, updated_date, source_file,
         try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE AS d
  FROM customer_feed WHERE customer_id IS NOT NULL AND updated_date IS NOT NULL
), late AS (
  SELECT r.customer_id, r.updated_date, r.source_file, r.d,
         (SELECT max(e.updated_date) FROM r e WHERE e.customer_id = r.customer_id AND e.source_file < r.source_file) AS newer_updated_date
  FROM r
)
SELECT l.customer_id, l.updated_date, l.source_file, l.newer_updated_date,
       CAST(datediff('day', (SELECT min_by(h.d, h.source_file) FROM r h WHERE h.customer_id = l.customer_id AND h.updated_date = l.newer_updated_date), l.d) AS INTEGER) AS delay_days
FROM late l WHERE l.updated_date < l.newer_updated_date
