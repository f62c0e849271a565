WITH @snapshot_ctes
SELECT r.snapshot_date, r.order_nbr, r.line_nbr, r.inventory_id, r.order_qty, r.open_qty,
  r.unit_price, r.ext_price, r.customer_id, r.order_date, r.requested_ship_date, r.warehouse_id,
  r.salesperson_id, r.order_status, r.business_unit
FROM resolved r WHERE r.snapshot_date = (SELECT d FROM last_pair)
  AND NOT EXISTS (SELECT 1 FROM resolved v WHERE v.snapshot_date = (SELECT p FROM last_pair)
                  AND v.order_nbr = r.order_nbr AND v.line_nbr = r.line_nbr)
