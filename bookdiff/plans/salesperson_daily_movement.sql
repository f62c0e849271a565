WITH @snapshot_ctes,
facts AS (
  SELECT snapshot_date, salesperson_id, CAST(open_qty AS DECIMAL(38,4)) * unit_price AS value, NULL AS notes, NULL AS change
  FROM resolved
  UNION ALL
  SELECT d.snapshot_date, CASE WHEN c.order_nbr IS NOT NULL THEN c.salesperson_id ELSE v.salesperson_id END, NULL, d.notes, d.delta_ext_price
  FROM deltas d
  LEFT JOIN resolved c USING (snapshot_date, order_nbr, line_nbr)
  LEFT JOIN prev_side v ON v.at_date = d.snapshot_date AND v.order_nbr = d.order_nbr AND v.line_nbr = d.line_nbr)
SELECT snapshot_date, salesperson_id, coalesce(sum(value), 0) AS open_total,
  coalesce(sum(change) FILTER (WHERE notes = 'NewLine'), 0) AS new_total,
  coalesce(sum(change) FILTER (WHERE notes = 'DeletedLine'), 0) AS deleted_total,
  coalesce(sum(change) FILTER (WHERE notes = 'Modified'), 0) AS modified_total,
  coalesce(sum(change) FILTER (WHERE notes LIKE 'Fulfilled%'), 0) AS fulfilled_total,
  count(notes) AS changed_lines
FROM facts GROUP BY snapshot_date, salesperson_id
