WITH @snapshot_ctes
SELECT * FROM deltas WHERE is_significant OR delta_status_change
