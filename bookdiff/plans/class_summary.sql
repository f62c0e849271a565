WITH @snapshot_ctes
SELECT notes, count(*) AS row_count, CAST(sum(delta_ext_price) AS DECIMAL(38,4)) AS total_delta
FROM deltas WHERE snapshot_date = (SELECT d FROM last_pair) GROUP BY notes
