WITH @snapshot_ctes
SELECT snapshot_date, order_nbr, line_nbr, ext_price, expected_ext,
  CAST(ext_price - expected_ext AS DECIMAL(18,4)) AS difference
FROM (SELECT *, CAST(CAST(open_qty AS DECIMAL(38,4)) * unit_price AS DECIMAL(18,4)) AS expected_ext FROM resolved) t
WHERE ext_price <> expected_ext
