WITH @snapshot_ctes,
totals AS (
  SELECT snapshot_date, customer_id, CAST(sum(CAST(open_qty AS DECIMAL(38,4)) * unit_price) AS DECIMAL(38,8)) AS open_value,
         CAST(coalesce(sum(CAST(open_qty AS DECIMAL(38,4)) * unit_price) FILTER (WHERE order_status = 'Credit Hold'), 0) AS DECIMAL(38,8)) AS held_value,
         bool_or(order_status = 'Credit Hold') AS held
  FROM resolved WHERE order_status NOT IN ('Shipped', 'Canceled') GROUP BY 1, 2)
SELECT t.snapshot_date, t.customer_id, t.open_value, t.held_value, c.credit_limit,
       CASE WHEN t.open_value > c.credit_limit AND NOT t.held THEN 'not_held'
            WHEN t.open_value <= c.credit_limit AND t.held THEN 'held_within_limit' END AS finding
FROM totals t LEFT JOIN customer_master c USING (customer_id)
