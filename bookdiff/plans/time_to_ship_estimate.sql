WITH @snapshot_ctes,
states AS (@lifecycle_states),
ends AS (
  SELECT order_nbr, line_nbr, min(snapshot_date) AS first_date, arg_min(state, snapshot_date) AS first_state,
         min(snapshot_date) FILTER (WHERE state = 'Shipped') AS ship_date,
         max(snapshot_date) FILTER (WHERE NOT is_terminal) AS open_date
  FROM states GROUP BY 1, 2),
spans AS (
  SELECT r.warehouse_id, e.ship_date IS NOT NULL AS ships, e.first_date - r.order_date AS seen_from, r.snapshot_date - r.order_date AS seen_to
  FROM ends e JOIN resolved r ON r.order_nbr = e.order_nbr AND r.line_nbr = e.line_nbr AND r.snapshot_date = coalesce(e.ship_date, e.open_date)
  WHERE e.first_state <> 'Shipped'),
ship_days AS (SELECT warehouse_id, seen_to AS day, count(*) AS shipping FROM spans WHERE ships GROUP BY 1, 2),
curve AS (
  SELECT d.warehouse_id, d.day, product(1 - d.shipping / r.at_risk) OVER (PARTITION BY d.warehouse_id ORDER BY d.day) AS unshipped
  FROM ship_days d JOIN (
    SELECT d.warehouse_id, d.day, count(*) AS at_risk FROM ship_days d JOIN spans s
      ON s.warehouse_id IS NOT DISTINCT FROM d.warehouse_id AND s.seen_from < d.day AND d.day <= s.seen_to GROUP BY 1, 2) r
  ON r.warehouse_id IS NOT DISTINCT FROM d.warehouse_id AND r.day = d.day),
counts AS (SELECT warehouse_id, count(*) AS lines, count(*) FILTER (WHERE ships) AS shipped_lines FROM spans GROUP BY 1)
SELECT c.warehouse_id, c.lines, c.shipped_lines, min(u.day) FILTER (WHERE u.unshipped <= 0.5 + 1e-9) AS median_days,
       min(u.day) FILTER (WHERE u.unshipped <= 0.1 + 1e-9) AS p90_days,
       round((1 - coalesce(min(u.unshipped) FILTER (WHERE u.day <= 30), 1)) * 100, 9) AS shipped_in_30_pct
FROM counts c LEFT JOIN curve u ON u.warehouse_id IS NOT DISTINCT FROM c.warehouse_id GROUP BY 1, 2, 3
