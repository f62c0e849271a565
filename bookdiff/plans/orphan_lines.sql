SELECT order_type, order_nbr, line_nbr, inventory_id, open_qty, ext_price, created_at FROM so_line l
WHERE NOT EXISTS (SELECT 1 FROM so_header h WHERE h.order_type = l.order_type AND h.order_nbr = l.order_nbr)
