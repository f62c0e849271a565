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
, latest AS (
  SELECT order_nbr, line_nbr, arg_max_null(state, snapshot_date) AS state, max(snapshot_date) AS as_of FROM states GROUP BY 1, 2),
outcomes AS (
  SELECT order_nbr,
    CASE WHEN bool_or(state NOT IN ('Shipped', 'Canceled', 'Deleted')) THEN 'open'
         WHEN bool_or(state = 'Shipped') THEN 'shipped'
         WHEN bool_or(state = 'Canceled') THEN 'canceled' ELSE 'deleted' END AS outcome,
    max(as_of) AS as_of, count(*) AS lines
  FROM latest GROUP BY 1)
SELECT * FROM outcomes
