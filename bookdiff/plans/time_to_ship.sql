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
, firsts AS (
  SELECT order_nbr, line_nbr, arg_min_null(state, snapshot_date) AS first_state FROM states GROUP BY 1, 2),
shipped AS (
  SELECT s.order_nbr, s.line_nbr, arg_min_null(s.snapshot_date - s.order_date, s.snapshot_date) AS days,
         arg_min_null(s.customer_id, s.snapshot_date) AS customer_id, arg_min_null(s.inventory_id, s.snapshot_date) AS inventory_id,
         arg_min_null(s.warehouse_id, s.snapshot_date) AS warehouse_id
  FROM states s JOIN firsts f USING (order_nbr, line_nbr)
  WHERE f.first_state <> 'Shipped' AND s.state = 'Shipped' GROUP BY 1, 2)
SELECT 'customer' AS dimension, customer_id AS group_value, count(*) AS lines, avg(days)::DOUBLE AS mean_days, max(days)::INTEGER AS max_days FROM shipped GROUP BY 2
UNION ALL SELECT 'item', inventory_id, count(*), avg(days)::DOUBLE, max(days)::INTEGER FROM shipped GROUP BY 2
UNION ALL SELECT 'warehouse', warehouse_id, count(*), avg(days)::DOUBLE, max(days)::INTEGER FROM shipped GROUP BY 2
