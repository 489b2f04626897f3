-- Per delivery date and group: transactions that entered and left, and the group's totals after it.
WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS INTEGER) END AS _cid,
         CASE WHEN regexp_full_match(trim(sales_amount), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_amount) AS DOUBLE) END AS _amt
  FROM sale_feed
), silver AS (
  SELECT transaction_id, store, order_state, _amt AS amount, source_file,
         strptime(regexp_extract(source_file, '([0-9]{8})[.]csv$', 1), '%Y%m%d')::DATE AS delivery_date,
         CASE WHEN regexp_full_match(updated_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(split_part(updated_date, '/', 1) || '/' || split_part(updated_date, '/', 2) || '/20' || split_part(updated_date, '/', 3), '%m/%d/%Y')::DATE END AS updated
  FROM typed
  WHERE transaction_id IS NOT NULL AND store IS NOT NULL
    AND NOT (coalesce(trim(customer_id) <> '', false) AND _cid IS NULL) AND NOT (coalesce(trim(sales_amount) <> '', false) AND _amt IS NULL)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated NULLS FIRST, source_file, order_state NULLS FIRST, amount NULLS FIRST, store) AS place
  FROM silver
), newest AS (  -- the greatest place that a transaction has reached by each delivery
  SELECT DISTINCT transaction_id, delivery_date, max(place) OVER (PARTITION BY transaction_id ORDER BY delivery_date) AS place
  FROM ranked
), steps AS (
  SELECT *, lag(place) OVER (PARTITION BY transaction_id ORDER BY delivery_date) AS earlier FROM newest
), changed AS (
  SELECT s.transaction_id, s.delivery_date, n.store, n.order_state, n.amount, o.transaction_id IS NOT NULL AS had, o.store AS old_store, o.order_state AS old_state, o.amount AS old_amount
  FROM steps s JOIN ranked n USING (transaction_id, place)
  LEFT JOIN ranked o ON o.transaction_id = s.transaction_id AND o.place = s.earlier
  WHERE o.transaction_id IS NULL OR (n.store, n.order_state, n.amount) IS DISTINCT FROM (o.store, o.order_state, o.amount)
), moves AS (
  SELECT delivery_date, store, order_state, amount, 1 AS sign FROM changed
  UNION ALL
  SELECT delivery_date, old_store, old_state, old_amount, -1 FROM changed WHERE had
), by_date AS (
  SELECT delivery_date, store, order_state, count(*) FILTER (sign = 1) AS entered_count, count(*) FILTER (sign = -1) AS left_count,
         coalesce(sum(sign) FILTER (amount IS NOT NULL), 0) AS amounts, coalesce(sum(sign * amount::DECIMAL(28, 6)), 0) AS amount
  FROM moves GROUP BY ALL
)
SELECT delivery_date, store, order_state, entered_count, left_count,
       (sum(entered_count - left_count) OVER so_far)::BIGINT AS transactions,
       CASE WHEN sum(amounts) OVER so_far > 0 THEN (sum(amount) OVER so_far)::DOUBLE END AS sales_amount
FROM by_date WINDOW so_far AS (PARTITION BY store, order_state ORDER BY delivery_date)
