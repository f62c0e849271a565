SELECT snapshot_date, order_nbr, line_nbr, load_id, rule, count(*) AS row_count FROM (
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:snapshot_date' AS rule FROM order_snapshot WHERE snapshot_date IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:order_nbr' AS rule FROM order_snapshot WHERE order_nbr IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:line_nbr' AS rule FROM order_snapshot WHERE line_nbr IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:inventory_id' AS rule FROM order_snapshot WHERE inventory_id IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:order_qty' AS rule FROM order_snapshot WHERE order_qty IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:open_qty' AS rule FROM order_snapshot WHERE open_qty IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:unit_price' AS rule FROM order_snapshot WHERE unit_price IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:ext_price' AS rule FROM order_snapshot WHERE ext_price IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:customer_id' AS rule FROM order_snapshot WHERE customer_id IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:order_date' AS rule FROM order_snapshot WHERE order_date IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'null:order_status' AS rule FROM order_snapshot WHERE order_status IS NULL
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'length:order_nbr' FROM order_snapshot WHERE length(order_nbr) > 20
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'length:warehouse_id' FROM order_snapshot WHERE length(warehouse_id) > 20
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'length:salesperson_id' FROM order_snapshot WHERE length(salesperson_id) > 20
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'length:order_status' FROM order_snapshot WHERE length(order_status) > 20
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'length:inventory_id' FROM order_snapshot WHERE length(inventory_id) > 30
UNION ALL
SELECT snapshot_date, order_nbr, line_nbr, load_id, 'length:customer_id' FROM order_snapshot WHERE length(customer_id) > 30
) t GROUP BY ALL
