WITH @snapshot_ctes
, reported AS (
  SELECT report_date, business_unit, customer_id, reported_open_total AS reported_total FROM (
    SELECT *, row_number() OVER (PARTITION BY report_date, business_unit, customer_id
                                 ORDER BY reported_at DESC, report_id DESC) AS rn FROM control_totals) t
  WHERE rn = 1),
computed AS (
  SELECT snapshot_date AS report_date, business_unit, customer_id,
         CAST(sum(CAST(open_qty AS DECIMAL(38,4)) * unit_price) AS DECIMAL(38,8)) AS computed_total
  FROM resolved GROUP BY 1, 2, 3)
SELECT coalesce(c.report_date, r.report_date) AS report_date, coalesce(c.business_unit, r.business_unit) AS business_unit,
  coalesce(c.customer_id, r.customer_id) AS customer_id, c.computed_total, r.reported_total,
  c.computed_total - r.reported_total AS difference,
  c.computed_total IS NULL OR r.reported_total IS NULL OR abs(c.computed_total - r.reported_total) > 0.01 AS out_of_tolerance
FROM computed c FULL JOIN reported r
  ON c.report_date = r.report_date AND c.business_unit = r.business_unit AND c.customer_id = r.customer_id
