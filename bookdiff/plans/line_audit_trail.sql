WITH @snapshot_ctes
, lr AS (
  SELECT r.*, dt.prev_date AS global_prev, dt.next_date AS global_next,
    lag(r.snapshot_date) OVER lw AS last_row_date, lag(r.open_qty) OVER lw AS l_open, lag(r.unit_price) OVER lw AS l_unit,
    lag(r.ext_price) OVER lw AS l_ext, lag(r.order_status) OVER lw AS l_status
  FROM resolved r JOIN dates dt USING (snapshot_date)
  WINDOW lw AS (PARTITION BY r.order_nbr, r.line_nbr ORDER BY r.snapshot_date)),
flagged AS (
  SELECT *, sum(CASE WHEN last_row_date IS NULL OR last_row_date IS DISTINCT FROM global_prev
                      OR open_qty IS DISTINCT FROM l_open OR unit_price IS DISTINCT FROM l_unit
                      OR ext_price IS DISTINCT FROM l_ext OR order_status IS DISTINCT FROM l_status THEN 1 ELSE 0 END)
      OVER (PARTITION BY order_nbr, line_nbr ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS version
  FROM lr)
SELECT order_nbr, line_nbr, CAST(version AS INTEGER) AS version, min(snapshot_date) AS valid_from,
  arg_max_null(global_next, snapshot_date) AS valid_to, arg_min_null(open_qty, snapshot_date) AS open_qty,
  arg_min_null(unit_price, snapshot_date) AS unit_price, arg_min_null(ext_price, snapshot_date) AS ext_price,
  arg_min_null(order_status, snapshot_date) AS order_status
FROM flagged GROUP BY order_nbr, line_nbr, version
