SELECT TIMESTAMP '2026-04-02 00:00:00' AS snapshot_date, l.order_type, l.order_nbr, h.customer_id, c.customer_name,
  l.line_nbr, l.inventory_id, i.description AS item_description, l.order_qty, l.open_qty, l.unit_price, l.ext_price,
  l.sched_ship_date, l.ship_date, l.shipped_qty, l.salesperson_id AS sales_rep, CAST(NULL AS VARCHAR) AS business_unit,
  h.order_date, h.request_date AS order_request_date, h.ship_date AS order_ship_date, l.line_order_date,
  l.line_request_date, l.ship_date AS line_ship_date, l.created_at AS line_created
FROM so_line l JOIN so_header h USING (order_type, order_nbr)
LEFT JOIN customer_master c USING (customer_id) LEFT JOIN item_master i USING (inventory_id)
