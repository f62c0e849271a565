WITH @snapshot_ctes
SELECT * FROM deltas
