WITH @snapshot_ctes,
named AS (
  SELECT 'customer_id' AS lookup_column, customer_id AS value, * FROM resolved
  UNION ALL SELECT 'inventory_id', inventory_id, * FROM resolved
  UNION ALL SELECT 'order_status', order_status, * FROM resolved)
SELECT lookup_column, value, count(*) AS snapshot_rows, count(DISTINCT (order_nbr, line_nbr)) AS lines,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM named GROUP BY 1, 2
