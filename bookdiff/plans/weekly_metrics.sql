WITH @snapshot_ctes
SELECT date_trunc('week', snapshot_date)::DATE AS week_start, min(snapshot_date) AS first_date,
  max(snapshot_date) AS last_date, arg_max_null(today_open_order_total, snapshot_date) AS closing_open_total,
  CAST(sum(deleted_total) AS DECIMAL(38,4)) AS deleted_total, sum(deleted_count)::BIGINT AS deleted_count,
  CAST(sum(modified_total) AS DECIMAL(38,4)) AS modified_total, sum(modified_count)::BIGINT AS modified_count,
  CAST(sum(new_order_total) AS DECIMAL(38,4)) AS new_order_total, sum(new_order_count)::BIGINT AS new_order_count
FROM metrics GROUP BY 1
