WITH @snapshot_ctes
SELECT snapshot_date AS snapshotDate, today_open_order_total AS todayOpenOrderTotal,
  coalesce(yesterday_open_order_total, 0) AS yesterdayOpenOrderTotal,
  coalesce(diff_from_yesterday, 0) AS diffFromYesterday,
  deleted_total AS deletedTotal, CAST(deleted_count AS INTEGER) AS deletedCount,
  modified_total AS modifiedTotal, CAST(modified_count AS INTEGER) AS modifiedCount,
  new_order_total AS newOrderTotal, CAST(new_order_count AS INTEGER) AS newOrderCount
FROM metrics
