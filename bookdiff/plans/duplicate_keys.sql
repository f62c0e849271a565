SELECT snapshot_date, order_nbr, line_nbr, count(*) AS row_count, count(DISTINCT load_id) AS load_count,
  count(DISTINCT (inventory_id, order_qty, open_qty, unit_price, ext_price, customer_id, order_date,
                  requested_ship_date, warehouse_id, salesperson_id, order_status, business_unit)) > 1 AS conflicting
FROM order_snapshot GROUP BY 1, 2, 3 HAVING count(*) > 1
