WITH @snapshot_ctes,
units AS (SELECT DISTINCT business_unit FROM resolved),
moved AS (
  SELECT d.snapshot_date, coalesce(c.business_unit, p.business_unit) AS business_unit, d.notes
  FROM deltas d JOIN dates dt USING (snapshot_date)
  LEFT JOIN resolved c ON c.snapshot_date = d.snapshot_date AND c.order_nbr = d.order_nbr AND c.line_nbr = d.line_nbr
  LEFT JOIN resolved p ON p.snapshot_date = dt.prev_date AND p.order_nbr = d.order_nbr AND p.line_nbr = d.line_nbr),
found AS (
  SELECT snapshot_date, business_unit, 'line_count' AS measure, count(*)::DOUBLE AS value FROM resolved GROUP BY 1, 2
  UNION ALL SELECT snapshot_date, business_unit, 'open_total', sum(CAST(open_qty AS DECIMAL(38,4)) * unit_price)::DOUBLE FROM resolved GROUP BY 1, 2
  UNION ALL SELECT snapshot_date, business_unit, 'new_lines', count(*) FROM moved WHERE notes = 'NewLine' GROUP BY 1, 2
  UNION ALL SELECT snapshot_date, business_unit, 'deleted_lines', count(*) FROM moved WHERE notes = 'DeletedLine' GROUP BY 1, 2),
series AS (
  SELECT dt.snapshot_date, u.business_unit, m.measure, coalesce(f.value, 0) AS value
  FROM dates dt CROSS JOIN units u CROSS JOIN (VALUES ('line_count'), ('open_total'), ('new_lines'), ('deleted_lines')) m(measure)
  LEFT JOIN found f ON f.snapshot_date = dt.snapshot_date AND f.business_unit = u.business_unit AND f.measure = m.measure
  WHERE dt.prev_date IS NOT NULL OR m.measure IN ('line_count', 'open_total')),
paired AS (
  SELECT s.*, b.value AS other FROM series s LEFT JOIN series b
    ON b.business_unit = s.business_unit AND b.measure = s.measure AND dayofweek(b.snapshot_date) = dayofweek(s.snapshot_date)
   AND b.snapshot_date < s.snapshot_date AND b.snapshot_date >= s.snapshot_date - 56),
middle AS (
  SELECT snapshot_date, business_unit, measure, value, CASE WHEN count(other) >= 4 THEN median(other) END AS expected
  FROM paired GROUP BY 1, 2, 3, 4),
around AS (
  SELECT m.*, 1.4826::DOUBLE * median(abs(p.other - m.expected)) AS spread
  FROM middle m JOIN paired p USING (snapshot_date, business_unit, measure) GROUP BY ALL)
SELECT snapshot_date, business_unit, measure, value, expected, spread, coalesce(abs(value - expected) > 3.5::DOUBLE * spread, false) AS flagged
FROM around
