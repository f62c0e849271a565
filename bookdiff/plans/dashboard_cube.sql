WITH @snapshot_ctes,
facts AS (
  SELECT snapshot_date, business_unit, warehouse_id, inventory_id, order_nbr, CAST(open_qty AS DECIMAL(38,4)) * unit_price AS value,
         NULL AS notes, NULL AS change
  FROM resolved
  UNION ALL
  SELECT d.snapshot_date, r.business_unit, r.warehouse_id, r.inventory_id, NULL, NULL, d.notes, d.delta_ext_price
  FROM deltas d JOIN hist_pairs hp USING (snapshot_date, order_nbr, line_nbr) JOIN dates dt USING (snapshot_date)
  JOIN resolved r ON r.order_nbr = d.order_nbr AND r.line_nbr = d.line_nbr
    AND r.snapshot_date = CASE WHEN hp.cur_present THEN d.snapshot_date ELSE dt.prev_date END)
SELECT snapshot_date,
  CASE GROUPING(business_unit, warehouse_id, item_class)
    WHEN 0 THEN 'business_unit,warehouse_id,item_class' WHEN 1 THEN 'business_unit,warehouse_id'
    WHEN 2 THEN 'business_unit,item_class' WHEN 3 THEN 'business_unit' WHEN 4 THEN 'warehouse_id,item_class'
    WHEN 5 THEN 'warehouse_id' WHEN 6 THEN 'item_class' ELSE 'total' END AS level,
  business_unit, warehouse_id, item_class, count(DISTINCT order_nbr) AS orders, count(order_nbr) AS lines,
  coalesce(sum(value), 0) AS open_total,
  coalesce(sum(change) FILTER (WHERE notes = 'NewLine'), 0) AS new_total,
  coalesce(sum(change) FILTER (WHERE notes = 'DeletedLine'), 0) AS deleted_total,
  coalesce(sum(change) FILTER (WHERE notes = 'Modified'), 0) AS modified_total,
  coalesce(sum(change) FILTER (WHERE notes LIKE 'Fulfilled%'), 0) AS fulfilled_total
FROM facts LEFT JOIN item_master USING (inventory_id)
GROUP BY snapshot_date, CUBE (business_unit, warehouse_id, item_class)
