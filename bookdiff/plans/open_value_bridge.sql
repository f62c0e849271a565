WITH @snapshot_ctes,
units AS (
  SELECT snapshot_date AS d, prev_date AS p, business_unit
  FROM dates JOIN (SELECT DISTINCT snapshot_date AS sd, business_unit FROM resolved) u ON sd IN (snapshot_date, prev_date)
  WHERE prev_date IS NOT NULL GROUP BY ALL),
now_rows AS (SELECT d, u.business_unit, order_nbr, line_nbr, open_qty AS q, unit_price AS u FROM units u JOIN resolved r ON r.snapshot_date = d AND r.business_unit = u.business_unit),
old_rows AS (SELECT d, u.business_unit, order_nbr, line_nbr, open_qty AS q, unit_price AS u FROM units u JOIN resolved r ON r.snapshot_date = p AND r.business_unit = u.business_unit)
SELECT coalesce(n.d, o.d) AS snapshot_date, coalesce(n.business_unit, o.business_unit) AS business_unit,
  coalesce(sum(CAST(o.q AS DECIMAL(38,4)) * o.u), 0) AS opening_total,
  coalesce(sum(CAST(n.q AS DECIMAL(38,4)) * n.u) FILTER (WHERE o.d IS NULL), 0) AS entered_total,
  coalesce(-sum(CAST(o.q AS DECIMAL(38,4)) * o.u) FILTER (WHERE n.d IS NULL), 0) AS left_total,
  coalesce(sum(CAST(n.q - o.q AS DECIMAL(38,4)) * o.u), 0) AS quantity_effect,
  coalesce(sum(CAST(n.u - o.u AS DECIMAL(38,4)) * n.q), 0) AS price_effect,
  coalesce(sum(CAST(n.q AS DECIMAL(38,4)) * n.u), 0) AS closing_total
FROM now_rows n FULL JOIN old_rows o
  ON n.d = o.d AND n.business_unit = o.business_unit AND n.order_nbr = o.order_nbr AND n.line_nbr = o.line_nbr
GROUP BY 1, 2
