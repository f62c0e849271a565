WITH @snapshot_ctes
SELECT 'Initial' AS record_type, snapshot_date, order_nbr, line_nbr, open_qty AS delta_open_qty,
  unit_price AS delta_unit_price, ext_price AS delta_ext_price, CAST(NULL AS DOUBLE) AS delta_pct,
  false AS delta_status_change, false AS is_significant, 'Baseline snapshot' AS notes
FROM resolved WHERE snapshot_date = (SELECT d FROM last_pair)
