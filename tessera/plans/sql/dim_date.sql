-- Calendar dimension: distinct calendar rows with a date id.
WITH dim_date AS (
  SELECT DISTINCT date_id, date_num, date, year_month_number, calendar_quarter, month_num, month_name
  FROM calendar_feed WHERE date_id IS NOT NULL
)
SELECT * FROM dim_date
