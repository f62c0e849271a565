WITH @snapshot_ctes,
line_rows AS (
  SELECT r.*, dt.next_date,
         lag(r.order_status) OVER lw AS prev_row_status,
         lead(r.snapshot_date) OVER lw AS next_row_date,
         max(CASE WHEN r.open_qty > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY r.order_nbr, r.line_nbr ORDER BY r.snapshot_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS had_open
  FROM resolved r JOIN dates dt USING (snapshot_date)
  WINDOW lw AS (PARTITION BY r.order_nbr, r.line_nbr ORDER BY r.snapshot_date)),
states AS (
  SELECT snapshot_date, order_nbr, line_nbr,
    CASE WHEN order_status = 'Canceled' THEN 'Canceled'
         WHEN order_status = 'Shipped' OR (open_qty = 0 AND coalesce(had_open, 0) = 1) THEN 'Shipped'
         WHEN order_status = 'Credit Hold' THEN 'Credit Hold'
         WHEN prev_row_status = 'Credit Hold' THEN 'Released from Hold'
         ELSE 'Open' END AS state,
    order_date, customer_id, inventory_id, warehouse_id
  FROM line_rows
  UNION ALL
  SELECT next_date, order_nbr, line_nbr, 'Deleted', NULL, NULL, NULL, NULL FROM line_rows
  WHERE next_date IS NOT NULL AND (next_row_date IS NULL OR next_row_date <> next_date))
, hold_rows AS (
  SELECT *, sum(CASE WHEN order_status = 'Credit Hold' AND coalesce(prev_row_status, '') <> 'Credit Hold' THEN 1 ELSE 0 END)
            OVER (PARTITION BY order_nbr, line_nbr ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS episode
  FROM line_rows),
episodes AS (
  SELECT order_nbr, line_nbr, min(snapshot_date) AS hold_start, max(snapshot_date) AS hold_end,
    arg_max_null(next_row_date, snapshot_date) AS resolved_on,
    CAST(arg_max_null(next_row_date, snapshot_date) - min(snapshot_date) AS INTEGER) AS days_to_resolve,
    arg_min_null(customer_id, snapshot_date) AS customer_id
  FROM hold_rows WHERE order_status = 'Credit Hold' GROUP BY order_nbr, line_nbr, episode)
SELECT customer_id, count(*) AS episodes, count(*) FILTER (WHERE resolved_on IS NULL) AS unresolved,
  count(DISTINCT (order_nbr, line_nbr)) AS lines_held, avg(days_to_resolve)::DOUBLE AS mean_days_to_resolve,
  max(days_to_resolve)::INTEGER AS max_days_to_resolve
FROM episodes GROUP BY 1
