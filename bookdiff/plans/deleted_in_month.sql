WITH @snapshot_ctes
SELECT CAST(sum(deleted_total) AS DECIMAL(38,4)) AS deleted_this_month FROM metrics
WHERE date_trunc('month', snapshot_date) = date_trunc('month', (SELECT max(snapshot_date) FROM dates))
