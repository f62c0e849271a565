WITH @snapshot_ctes
SELECT * FROM resolved
WHERE snapshot_date < date_trunc('month', (SELECT max(snapshot_date) FROM resolved))
