WITH @snapshot_ctes,
prev_rows AS (
  SELECT r.order_nbr, r.line_nbr, r.requested_ship_date AS prev_ship, dt.snapshot_date
  FROM resolved r JOIN dates dt ON dt.prev_date = r.snapshot_date),
moved AS (
  SELECT c.snapshot_date, c.requested_ship_date AS cur_ship, v.prev_ship
  FROM resolved c JOIN prev_rows v
    ON v.snapshot_date = c.snapshot_date AND v.order_nbr = c.order_nbr AND v.line_nbr = c.line_nbr
  WHERE c.requested_ship_date IS DISTINCT FROM v.prev_ship)
SELECT snapshot_date,
  count(*) FILTER (WHERE cur_ship > prev_ship) AS pushed_out,
  count(*) FILTER (WHERE cur_ship < prev_ship) AS pulled_in,
  count(*) FILTER (WHERE cur_ship IS NULL) AS cleared,
  count(*) FILTER (WHERE prev_ship IS NULL) AS "set",
  CAST(coalesce(sum(cur_ship - prev_ship) FILTER (WHERE cur_ship > prev_ship), 0) AS BIGINT) AS days_pushed
FROM moved GROUP BY 1
