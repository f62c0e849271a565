WITH @snapshot_ctes
SELECT snapshot_date, today_open_order_total,
  coalesce(yesterday_open_order_total, 0) AS yesterday_open_order_total,
  coalesce(diff_from_yesterday, 0) AS diff_from_yesterday,
  deleted_total, CAST(deleted_count AS INTEGER) AS deleted_count,
  modified_total, CAST(modified_count AS INTEGER) AS modified_count,
  new_order_total, CAST(new_order_count AS INTEGER) AS new_order_count FROM metrics
