WITH @snapshot_ctes
SELECT snapshot_date,
  CASE WHEN snapshot_date - order_date >= 91 THEN 'over 90'
       WHEN snapshot_date - order_date >= 61 THEN '61-90'
       WHEN snapshot_date - order_date >= 31 THEN '31-60'
       ELSE '0-30' END AS age_bucket,
  count(*) AS lines,
  CAST(sum(CAST(open_qty AS DECIMAL(38,4)) * unit_price) AS DECIMAL(38,8)) AS open_total
FROM resolved WHERE order_status NOT IN ('Shipped', 'Canceled')
GROUP BY 1, 2
