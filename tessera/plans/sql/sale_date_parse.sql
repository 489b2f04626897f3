-- Distinct sale date texts, parsed, with calendar membership.
SELECT transaction_date, CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(split_part(transaction_date, '/', 1) || '/' || split_part(transaction_date, '/', 2) || '/20' || split_part(transaction_date, '/', 3), '%m/%d/%Y')::DATE END AS sale_date,
       coalesce(CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(split_part(transaction_date, '/', 1) || '/' || split_part(transaction_date, '/', 2) || '/20' || split_part(transaction_date, '/', 3), '%m/%d/%Y')::DATE END IN (SELECT CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')::DATE END FROM calendar_feed WHERE CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')::DATE END IS NOT NULL), false) AS in_calendar,
       count(*) AS sale_rows
FROM sale_feed GROUP BY transaction_date
