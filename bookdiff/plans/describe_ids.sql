SELECT j.*, c.customer_name, i.description AS item_description FROM (SELECT l.order_type, l.order_nbr, l.line_nbr, h.customer_id, h.status AS order_status, h.order_date,
  h.request_date, h.business_unit, l.inventory_id, l.order_qty, l.open_qty, l.shipped_qty, l.unit_price,
  l.ext_price, l.sched_ship_date, l.ship_date, l.salesperson_id, l.warehouse_id, l.created_at
FROM so_line l JOIN so_header h ON h.order_type = l.order_type AND h.order_nbr = l.order_nbr) j
LEFT JOIN customer_master c ON c.customer_id = j.customer_id
LEFT JOIN item_master i ON i.inventory_id = j.inventory_id
