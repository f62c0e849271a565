WITH @snapshot_ctes,
canceled AS (
  SELECT snapshot_date, CAST(sum(CAST(cur_open_qty AS DECIMAL(38,4)) * cur_unit_price) AS DECIMAL(38,8)) AS part
  FROM hist_pairs WHERE cur_present AND prev_present AND cur_status = 'Canceled' GROUP BY snapshot_date)
SELECT m.snapshot_date, m.diff_from_yesterday - m.all_classes_total AS residual,
  coalesce(c.part, 0) AS canceled_part,
  m.diff_from_yesterday - m.all_classes_total - coalesce(c.part, 0) AS drift_part
FROM metrics m LEFT JOIN canceled c USING (snapshot_date)
WHERE m.yesterday_open_order_total IS NOT NULL
