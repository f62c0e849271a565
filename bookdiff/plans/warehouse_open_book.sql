WITH @snapshot_ctes
SELECT snapshot_date, warehouse_id, count(*) AS lines,
  CAST(sum(CAST(open_qty AS DECIMAL(38,4)) * unit_price) AS DECIMAL(38,8)) AS open_total
FROM resolved GROUP BY 1, 2
