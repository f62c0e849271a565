WITH @snapshot_ctes,
recon AS (@reconcile_control_totals),
rules(n, rule, stored, canceled) AS (
  VALUES (0, 'as_computed', false, true), (1, 'without_canceled', false, false),
         (2, 'stored_values', true, true), (3, 'stored_without_canceled', true, false)),
line_values AS (
  SELECT c.report_date, c.business_unit, c.customer_id, c.reported_total, u.n, u.rule, r.order_nbr || '/' || r.line_nbr AS line,
         CASE WHEN r.order_status = 'Canceled' AND NOT u.canceled THEN NULL WHEN u.stored THEN CAST(r.ext_price AS DECIMAL(38,8))
              ELSE CAST(CAST(r.open_qty AS DECIMAL(38,4)) * r.unit_price AS DECIMAL(38,8)) END AS v
  FROM recon c JOIN resolved r ON r.snapshot_date = c.report_date AND r.business_unit = c.business_unit AND r.customer_id = c.customer_id
  CROSS JOIN rules u
  WHERE c.out_of_tolerance AND c.computed_total IS NOT NULL AND c.reported_total IS NOT NULL),
totals AS (
  SELECT report_date, business_unit, customer_id, n, rule, coalesce(sum(v), 0) - any_value(reported_total) AS remaining
  FROM line_values GROUP BY 1, 2, 3, 4, 5),
nearest AS (
  SELECT * FROM totals QUALIFY row_number() OVER (PARTITION BY report_date, business_unit, customer_id ORDER BY abs(remaining), n) = 1)
SELECT t.report_date, t.business_unit, t.customer_id, t.rule, t.remaining, abs(t.remaining) <= 0.01 AS explained,
       coalesce(list(l.line ORDER BY l.line) FILTER (WHERE l.line IS NOT NULL), []) AS suspect_lines
FROM nearest t LEFT JOIN line_values l
  ON l.report_date = t.report_date AND l.business_unit = t.business_unit AND l.customer_id = t.customer_id AND l.n = t.n
 AND abs(t.remaining) > 0.01 AND (abs(l.v - t.remaining) <= 0.01 OR abs(l.v + t.remaining) <= 0.01)
GROUP BY 1, 2, 3, 4, 5, 6
