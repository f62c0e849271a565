WITH @snapshot_ctes
SELECT snapshot_date, prev_status AS from_status, cur_status AS to_status, count(*) AS lines
FROM hist_pairs WHERE prev_present AND cur_present AND prev_status <> cur_status GROUP BY 1, 2, 3
