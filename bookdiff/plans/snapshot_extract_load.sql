WITH joined AS (
  SELECT DATE '2026-04-02' AS snapshot_date,
         regexp_replace(l.order_type, '^\s+|\s+$', '', 'g') AS order_type,
         regexp_replace(l.order_nbr, '^\s+|\s+$', '', 'g') AS order_nbr,
         l.line_nbr,
         regexp_replace(l.inventory_id, '^\s+|\s+$', '', 'g') AS inventory_id,
         l.order_qty, l.open_qty, l.unit_price, l.ext_price,
         regexp_replace(h.customer_id, '^\s+|\s+$', '', 'g') AS customer_id,
         h.order_date, h.request_date AS requested_ship_date,
         regexp_replace(l.warehouse_id, '^\s+|\s+$', '', 'g') AS warehouse_id,
         regexp_replace(l.salesperson_id, '^\s+|\s+$', '', 'g') AS salesperson_id,
         regexp_replace(h.status, '^\s+|\s+$', '', 'g') AS order_status,
         regexp_replace(h.business_unit, '^\s+|\s+$', '', 'g') AS business_unit
  FROM so_line l JOIN so_header h ON h.order_type = l.order_type AND h.order_nbr = l.order_nbr
),
shared_keys AS (
  SELECT order_nbr, line_nbr FROM joined GROUP BY order_nbr, line_nbr HAVING count(DISTINCT order_type) > 1
)
SELECT snapshot_date, order_nbr, line_nbr, inventory_id, order_qty, open_qty, unit_price, ext_price,
       customer_id, order_date, requested_ship_date, warehouse_id, salesperson_id, order_status, business_unit
FROM joined j
WHERE NOT EXISTS (SELECT 1 FROM shared_keys k WHERE k.order_nbr = j.order_nbr AND k.line_nbr = j.line_nbr)
  AND order_nbr IS NOT NULL AND line_nbr IS NOT NULL AND inventory_id IS NOT NULL
  AND order_qty IS NOT NULL AND open_qty IS NOT NULL AND unit_price IS NOT NULL AND ext_price IS NOT NULL
  AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_status IS NOT NULL
  AND business_unit IS NOT NULL
  AND length(order_nbr) <= 20 AND coalesce(length(warehouse_id), 0) <= 20
  AND coalesce(length(salesperson_id), 0) <= 20 AND length(order_status) <= 20
  AND length(inventory_id) <= 30 AND length(customer_id) <= 30
