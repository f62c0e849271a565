WITH @snapshot_ctes
SELECT order_nbr, line_nbr, prev_open_qty, prev_unit_price, prev_ext_price, prev_status,
  cur_open_qty, cur_unit_price, cur_ext_price, cur_status
FROM hist_pairs WHERE snapshot_date = (SELECT d FROM last_pair) AND prev_present AND cur_present AND cur_status <> 'Canceled'
  AND (cur_open_qty <> prev_open_qty OR cur_unit_price <> prev_unit_price
       OR cur_ext_price <> prev_ext_price OR cur_status <> prev_status)
