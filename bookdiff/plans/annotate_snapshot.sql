WITH @snapshot_ctes
SELECT r.snapshot_date, r.order_nbr, r.line_nbr, r.inventory_id, r.order_qty, r.open_qty,
  r.unit_price, r.ext_price, r.customer_id, r.order_date, r.requested_ship_date, r.warehouse_id,
  r.salesperson_id, r.order_status, r.business_unit,
  CASE WHEN v.order_nbr IS NOT NULL AND r.unit_price = v.unit_price AND r.order_status = v.order_status
            AND r.open_qty > 0 AND r.open_qty < v.open_qty THEN 'FulfilledPartial'
       WHEN v.order_nbr IS NOT NULL AND r.unit_price = v.unit_price AND r.order_status = v.order_status
            AND v.open_qty > 0 AND r.open_qty = 0 THEN 'FulfilledComplete'
       WHEN v.order_nbr IS NULL THEN 'NewLine'
       WHEN r.order_status = 'Canceled' THEN 'DeletedLine' END AS notes
FROM resolved r
LEFT JOIN resolved v ON v.snapshot_date = (SELECT p FROM last_pair)
  AND v.order_nbr = r.order_nbr AND v.line_nbr = r.line_nbr
WHERE r.snapshot_date = (SELECT d FROM last_pair)
