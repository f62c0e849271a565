WITH @snapshot_ctes
, cur_orders AS (SELECT DISTINCT snapshot_date, order_nbr FROM resolved),
new_orders AS (
  SELECT c.snapshot_date, c.order_nbr FROM cur_orders c JOIN dates dt USING (snapshot_date)
  WHERE dt.prev_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM resolved v WHERE v.snapshot_date = dt.prev_date AND v.order_nbr = c.order_nbr))
SELECT dt.snapshot_date, count(DISTINCT n.order_nbr) AS new_orders,
  count(d.notes) AS new_order_lines, CAST(coalesce(sum(d.delta_ext_price), 0) AS DECIMAL(38,4)) AS new_order_value
FROM dates dt LEFT JOIN new_orders n USING (snapshot_date)
LEFT JOIN deltas d ON d.snapshot_date = n.snapshot_date AND d.order_nbr = n.order_nbr AND d.notes = 'NewLine'
WHERE dt.prev_date IS NOT NULL GROUP BY 1
