WITH @snapshot_ctes
SELECT * FROM resolved
