WITH @snapshot_ctes
SELECT snapshot_date, total AS open_order_total,
  lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
  lag(total) OVER (ORDER BY snapshot_date) AS previous_total,
  total - lag(total) OVER (ORDER BY snapshot_date) AS difference FROM open_totals
