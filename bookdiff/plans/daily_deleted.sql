WITH @snapshot_ctes
SELECT snapshot_date, CAST(sum(delta_ext_price) AS DECIMAL(28,4)) AS total,
  count(*) AS line_count FROM deltas WHERE notes IN ('DeletedLine') GROUP BY snapshot_date
