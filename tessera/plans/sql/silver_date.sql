-- Calendar rows with a date id.
SELECT * FROM calendar_feed WHERE date_id IS NOT NULL
