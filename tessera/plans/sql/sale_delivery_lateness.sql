-- Per sale delivery: all rows, dated rows, rows over a week late, rows dated after the delivery, largest lag.
WITH s AS (
  SELECT source_file,
         try_strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE AS delivery_date,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
              try_strptime(split_part(transaction_date, '/', 1) || '/' || split_part(transaction_date, '/', 2) || '/20'
                           || split_part(transaction_date, '/', 3), '%m/%d/%Y')::DATE END AS day
  FROM sale_feed
)
SELECT source_file, any_value(delivery_date) AS delivery_date, count(*) AS sale_rows, count(day) AS dated_rows,
       count(*) FILTER (WHERE delivery_date - day > 7) AS late_rows,
       count(*) FILTER (WHERE delivery_date - day < 0) AS future_rows,
       CAST(max(delivery_date - day) AS INTEGER) AS max_lag_days
FROM s GROUP BY source_file
