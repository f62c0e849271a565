WITH @snapshot_ctes
, per_date AS (
  SELECT snapshot_date, count(*) AS line_count,
         CAST(sum(CAST(open_qty AS DECIMAL(38,4)) * unit_price) AS DECIMAL(38,8)) AS open_total
  FROM resolved GROUP BY 1),
chg AS (
  SELECT *, CASE WHEN lag(line_count) OVER w = 0 THEN NULL
                 ELSE (line_count - lag(line_count) OVER w)::DOUBLE * 100 / (lag(line_count) OVER w)::DOUBLE END AS line_count_change_pct,
            CASE WHEN lag(open_total) OVER w = 0 THEN NULL
                 ELSE (open_total - lag(open_total) OVER w)::DOUBLE * 100 / (lag(open_total) OVER w)::DOUBLE END AS open_total_change_pct
  FROM per_date WINDOW w AS (ORDER BY snapshot_date))
SELECT *, coalesce(abs(line_count_change_pct) > 20, false) OR coalesce(abs(open_total_change_pct) > 20, false) AS flagged
FROM chg
