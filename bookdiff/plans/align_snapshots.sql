WITH @snapshot_ctes
SELECT prev_present, cur_present, order_nbr, line_nbr, prev_open_qty, prev_unit_price,
  prev_ext_price, prev_status, cur_open_qty, cur_unit_price, cur_ext_price, cur_status
FROM hist_pairs WHERE snapshot_date = (SELECT d FROM last_pair)
