WITH @snapshot_ctes
SELECT 'Initial' AS record_type, snapshot_date, order_nbr, line_nbr, open_qty AS delta_open_qty,
  unit_price AS delta_unit_price, ext_price AS delta_ext_price, CAST(NULL AS DOUBLE) AS delta_pct,
  false AS delta_status_change, false AS is_significant, 'Baseline snapshot' AS notes
FROM resolved WHERE snapshot_date = (SELECT d FROM last_pair)
UNION ALL
SELECT 'Delta' AS record_type, * FROM (SELECT snapshot_date, order_nbr, line_nbr,
  CAST(co - po AS DECIMAL(18,4)) AS delta_open_qty, CAST(cu - pu AS DECIMAL(18,4)) AS delta_unit_price,
  CAST(ce - pe AS DECIMAL(18,4)) AS delta_ext_price,
  CASE WHEN pe = 0 THEN NULL ELSE CAST(ce - pe AS DOUBLE) / CAST(pe AS DOUBLE) * 100 END AS delta_pct,
  cs <> ps AS delta_status_change,
  abs(ce - pe) > 1000 OR cs <> ps OR co <> po AS is_significant,
  CASE WHEN cs <> ps THEN 'StatusChange' ELSE 'Modified' END AS notes
FROM (SELECT snapshot_date, order_nbr, line_nbr, prev_present, cur_present,
        coalesce(cur_open_qty, 0) co, coalesce(prev_open_qty, 0) po, coalesce(cur_unit_price, 0) cu,
        coalesce(prev_unit_price, 0) pu, coalesce(cur_ext_price, 0) ce, coalesce(prev_ext_price, 0) pe,
        coalesce(cur_status, '') cs, coalesce(prev_status, '') ps
      FROM hist_pairs WHERE snapshot_date = (SELECT d FROM last_pair) AND prev_present AND cur_present) t) x
