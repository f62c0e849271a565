WITH @snapshot_ctes,
demand AS (
  SELECT snapshot_date, order_nbr, line_nbr, inventory_id, open_qty AS qty
  FROM cur_side WHERE order_status <> 'Canceled'
  UNION ALL
  SELECT at_date, order_nbr, line_nbr, inventory_id, -open_qty FROM prev_side WHERE order_status <> 'Canceled'),
moved AS (
  SELECT snapshot_date, order_nbr, line_nbr, inventory_id, sum(qty) AS qty FROM demand GROUP BY ALL HAVING sum(qty) <> 0)
SELECT snapshot_date, inventory_id,
  coalesce(sum(qty) FILTER (WHERE notes = 'NewLine'), 0) AS new_qty,
  coalesce(sum(qty) FILTER (WHERE notes = 'DeletedLine'), 0) AS deleted_qty,
  coalesce(sum(qty) FILTER (WHERE notes = 'Modified' OR notes IS NULL), 0) AS modified_qty,
  coalesce(sum(qty) FILTER (WHERE notes LIKE 'Fulfilled%'), 0) AS fulfilled_qty,
  sum(qty) AS net_qty
FROM moved LEFT JOIN deltas USING (snapshot_date, order_nbr, line_nbr)
GROUP BY snapshot_date, inventory_id
