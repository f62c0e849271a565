WITH @snapshot_ctes
SELECT order_nbr, line_nbr, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
  count(*) AS dates_present, arg_min_null(order_status, snapshot_date) AS first_status,
  arg_max_null(order_status, snapshot_date) AS last_status FROM resolved GROUP BY 1, 2
