WITH @snapshot_ctes
SELECT 'customer' AS kind, customer_id AS ref_id, 'order_snapshot' AS source, count(*) AS row_count
FROM resolved WHERE customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'customer', customer_id, 'so_header', count(*) FROM so_header
WHERE customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'item', inventory_id, 'order_snapshot', count(*) FROM resolved
WHERE inventory_id NOT IN (SELECT inventory_id FROM item_master WHERE inventory_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'item', inventory_id, 'so_line', count(*) FROM so_line
WHERE inventory_id NOT IN (SELECT inventory_id FROM item_master WHERE inventory_id IS NOT NULL) GROUP BY 2
