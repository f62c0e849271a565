WITH @snapshot_ctes
SELECT snapshot_date, today_open_order_total, yesterday_open_order_total,
  diff_from_yesterday, deleted_total, deleted_count, modified_total, modified_count,
  new_order_total, new_order_count FROM metrics
