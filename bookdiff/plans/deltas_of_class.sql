WITH @snapshot_ctes
SELECT * FROM deltas WHERE notes IN ('DeletedLine')
