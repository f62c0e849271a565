WITH @snapshot_ctes
SELECT CAST(row_number() OVER (ORDER BY changes DESC, order_nbr, line_nbr) AS INTEGER) AS rank, *
FROM (SELECT order_nbr, line_nbr, count(*) AS changes, CAST(sum(delta_ext_price) AS DECIMAL(38,4)) AS total_delta
      FROM deltas GROUP BY 1, 2) t
ORDER BY changes DESC, order_nbr, line_nbr LIMIT 100
