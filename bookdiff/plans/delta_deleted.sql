WITH @snapshot_ctes
SELECT * FROM deltas WHERE snapshot_date = (SELECT d FROM last_pair) AND notes = 'DeletedLine'
