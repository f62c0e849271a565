WITH reconciled AS (@reconcile_control_totals),
numbered AS (
  SELECT report_date, row_number() OVER (ORDER BY report_date) AS number FROM (SELECT DISTINCT report_date FROM reconciled) t),
gaps AS (
  SELECT r.*, n.number,
         n.number - lag(n.number) OVER (PARTITION BY business_unit, customer_id ORDER BY n.number) IS DISTINCT FROM 1 AS starts
  FROM reconciled r JOIN numbered n USING (report_date) WHERE out_of_tolerance),
streaks AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY business_unit, customer_id ORDER BY number) AS streak FROM gaps)
SELECT business_unit, customer_id, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS dates,
  count(*) FILTER (WHERE difference IS NULL) AS missing_dates, max(abs(difference)) AS largest_difference,
  max(number) = (SELECT max(number) FROM numbered) AS ongoing
FROM streaks GROUP BY business_unit, customer_id, streak
