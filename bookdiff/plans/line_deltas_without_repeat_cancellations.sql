WITH @snapshot_ctes
SELECT dl.* FROM deltas dl
LEFT JOIN hist_pairs hp USING (snapshot_date, order_nbr, line_nbr)
WHERE dl.snapshot_date = (SELECT d FROM last_pair)
  AND NOT (dl.notes = 'DeletedLine' AND hp.prev_present AND hp.prev_status = 'Canceled')
