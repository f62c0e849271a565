WITH @snapshot_ctes
SELECT date_trunc('month', snapshot_date)::DATE AS month, notes, count(*) AS row_count,
  CAST(sum(delta_ext_price) AS DECIMAL(38,4)) AS total_delta, count(*) FILTER (WHERE is_significant) AS significant_count
FROM deltas GROUP BY 1, 2
