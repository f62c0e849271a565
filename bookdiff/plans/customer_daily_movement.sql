WITH @snapshot_ctes
, open_part AS (
  SELECT snapshot_date, customer_id, CAST(sum(CAST(open_qty AS DECIMAL(38,4)) * unit_price) AS DECIMAL(38,8)) AS open_total
  FROM resolved GROUP BY 1, 2),
delta_part AS (
  SELECT d.snapshot_date, CASE WHEN hp.cur_present THEN hp.cur_customer_id ELSE hp.prev_customer_id END AS customer_id,
    CAST(coalesce(sum(d.delta_ext_price) FILTER (WHERE d.notes = 'NewLine'), 0) AS DECIMAL(38,4)) AS new_total,
    CAST(coalesce(sum(d.delta_ext_price) FILTER (WHERE d.notes = 'DeletedLine'), 0) AS DECIMAL(38,4)) AS deleted_total,
    CAST(coalesce(sum(d.delta_ext_price) FILTER (WHERE d.notes = 'Modified'), 0) AS DECIMAL(38,4)) AS modified_total,
    CAST(coalesce(sum(d.delta_ext_price) FILTER (WHERE d.notes IN ('FulfilledComplete', 'FulfilledPartial')), 0) AS DECIMAL(38,4)) AS fulfilled_total,
    count(*) AS changed_lines
  FROM deltas d JOIN hist_pairs hp USING (snapshot_date, order_nbr, line_nbr) GROUP BY 1, 2)
SELECT coalesce(o.snapshot_date, dp.snapshot_date) AS snapshot_date, coalesce(o.customer_id, dp.customer_id) AS customer_id,
  coalesce(o.open_total, 0) AS open_total, coalesce(dp.new_total, 0) AS new_total, coalesce(dp.deleted_total, 0) AS deleted_total,
  coalesce(dp.modified_total, 0) AS modified_total, coalesce(dp.fulfilled_total, 0) AS fulfilled_total,
  coalesce(dp.changed_lines, 0) AS changed_lines
FROM open_part o FULL JOIN delta_part dp ON o.snapshot_date = dp.snapshot_date AND o.customer_id = dp.customer_id
