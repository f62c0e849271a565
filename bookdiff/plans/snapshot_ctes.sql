-- Shared CTEs of the reference SQL: resolved snapshot rows, the date list,
-- each date's rows matched with the previous date's rows, and the deltas
-- written as five mutually exclusive selects.
resolved AS (
  SELECT snapshot_date, order_nbr, line_nbr, inventory_id, order_qty, open_qty, unit_price,
         ext_price, customer_id, order_date, requested_ship_date, warehouse_id, salesperson_id,
         CASE lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g'))
              WHEN 'open' THEN 'Open' WHEN 'credit hold' THEN 'Credit Hold'
              WHEN 'back order' THEN 'Back Order' WHEN 'shipped' THEN 'Shipped'
              WHEN 'canceled' THEN 'Canceled'
              ELSE regexp_replace(order_status, '^\s+|\s+$', '', 'g') END AS order_status,
         business_unit, load_id, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, order_nbr, line_nbr
                                     ORDER BY loaded_at DESC, load_id DESC) AS rn
        FROM order_snapshot) t
  WHERE rn = 1
),
dates AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM resolved) t
),
last_pair AS (
  SELECT snapshot_date AS d, prev_date AS p FROM dates WHERE next_date IS NULL
),
cur_side AS (
  SELECT r.*, dt.prev_date FROM resolved r JOIN dates dt USING (snapshot_date)
  WHERE dt.prev_date IS NOT NULL
),
prev_side AS (
  SELECT r.*, dt.snapshot_date AS at_date FROM resolved r JOIN dates dt ON dt.prev_date = r.snapshot_date
),
hist_pairs AS (
  SELECT coalesce(c.snapshot_date, v.at_date) AS snapshot_date,
         coalesce(c.order_nbr, v.order_nbr) AS order_nbr,
         coalesce(c.line_nbr, v.line_nbr) AS line_nbr,
         c.order_nbr IS NOT NULL AS cur_present, v.order_nbr IS NOT NULL AS prev_present,
         c.open_qty AS cur_open_qty, c.unit_price AS cur_unit_price, c.ext_price AS cur_ext_price,
         c.order_status AS cur_status, c.customer_id AS cur_customer_id,
         c.inventory_id AS cur_inventory_id, c.warehouse_id AS cur_warehouse_id,
         v.open_qty AS prev_open_qty, v.unit_price AS prev_unit_price, v.ext_price AS prev_ext_price,
         v.order_status AS prev_status, v.customer_id AS prev_customer_id,
         v.inventory_id AS prev_inventory_id, v.warehouse_id AS prev_warehouse_id
  FROM cur_side c FULL JOIN prev_side v
    ON c.snapshot_date = v.at_date AND c.order_nbr = v.order_nbr AND c.line_nbr = v.line_nbr
),
pct_parts AS (
  SELECT *, CAST((cur_ext_price - prev_ext_price) * 10000 AS HUGEINT) AS pn,
            CAST(prev_ext_price * 10000 AS HUGEINT) AS pm
  FROM hist_pairs
),
deltas AS (
  SELECT snapshot_date, order_nbr, line_nbr, cur_open_qty AS delta_open_qty,
         cur_unit_price AS delta_unit_price, cur_ext_price AS delta_ext_price,
         CAST(NULL AS DECIMAL(6,2)) AS delta_pct, false AS delta_status_change,
         true AS is_significant, 'NewLine' AS notes
  FROM hist_pairs WHERE NOT prev_present
  UNION ALL
  SELECT snapshot_date, order_nbr, line_nbr, -prev_open_qty, -prev_unit_price, -prev_ext_price,
         NULL, cur_present, true, 'DeletedLine'
  FROM hist_pairs WHERE prev_present AND (NOT cur_present OR cur_status = 'Canceled')
  UNION ALL
  SELECT snapshot_date, order_nbr, line_nbr, CAST(cur_open_qty - prev_open_qty AS DECIMAL(18,4)), 0,
         CAST(CAST(cur_open_qty - prev_open_qty AS DECIMAL(38,4)) * prev_unit_price AS DECIMAL(18,4)),
         NULL, false, false, 'FulfilledComplete'
  FROM hist_pairs
  WHERE prev_present AND cur_present AND cur_status <> 'Canceled'
    AND cur_unit_price = prev_unit_price AND cur_status = prev_status
    AND prev_open_qty > 0 AND cur_open_qty = 0
  UNION ALL
  SELECT snapshot_date, order_nbr, line_nbr, CAST(cur_open_qty - prev_open_qty AS DECIMAL(18,4)), 0,
         CAST(CAST(cur_open_qty - prev_open_qty AS DECIMAL(38,4)) * prev_unit_price AS DECIMAL(18,4)),
         NULL, false, false, 'FulfilledPartial'
  FROM hist_pairs
  WHERE prev_present AND cur_present AND cur_status <> 'Canceled'
    AND cur_unit_price = prev_unit_price AND cur_status = prev_status
    AND cur_open_qty > 0 AND cur_open_qty < prev_open_qty
  UNION ALL
  SELECT snapshot_date, order_nbr, line_nbr,
         CAST(cur_open_qty - prev_open_qty AS DECIMAL(18,4)),
         CAST(cur_unit_price - prev_unit_price AS DECIMAL(18,4)),
         CAST(cur_ext_price - prev_ext_price AS DECIMAL(18,4)),
         CASE WHEN pm = 0 THEN NULL
              WHEN (20000 * abs(pn) + abs(pm)) // (2 * abs(pm)) > 999999 THEN NULL
              ELSE CAST(sign(pn) * sign(pm) * ((20000 * abs(pn) + abs(pm)) // (2 * abs(pm)))
                        AS DECIMAL(12,0)) * CAST(0.01 AS DECIMAL(3,2)) END,
         cur_status <> prev_status,
         abs(cur_ext_price - prev_ext_price) > 1000 OR cur_status <> prev_status,
         'Modified'
  FROM pct_parts
  WHERE prev_present AND cur_present AND cur_status <> 'Canceled'
    AND NOT (cur_unit_price = prev_unit_price AND cur_status = prev_status
             AND ((prev_open_qty > 0 AND cur_open_qty = 0)
                  OR (cur_open_qty > 0 AND cur_open_qty < prev_open_qty)))
    AND (cur_open_qty <> prev_open_qty OR cur_unit_price <> prev_unit_price
         OR cur_ext_price <> prev_ext_price OR cur_status <> prev_status)
),
open_totals AS (
  SELECT snapshot_date, CAST(sum(CAST(open_qty AS DECIMAL(38,4)) * unit_price) AS DECIMAL(38,8)) AS total
  FROM resolved GROUP BY snapshot_date
),
metrics AS (
  SELECT t.snapshot_date,
         t.total AS today_open_order_total,
         lag(t.total) OVER (ORDER BY t.snapshot_date) AS yesterday_open_order_total,
         t.total - lag(t.total) OVER (ORDER BY t.snapshot_date) AS diff_from_yesterday,
         CAST(coalesce(sum(dl.delta_ext_price) FILTER (WHERE dl.notes = 'DeletedLine'), 0) AS DECIMAL(28,4)) AS deleted_total,
         count(dl.notes) FILTER (WHERE dl.notes = 'DeletedLine') AS deleted_count,
         CAST(coalesce(sum(dl.delta_ext_price) FILTER (WHERE dl.notes IN ('Modified', 'StatusChange')), 0) AS DECIMAL(28,4)) AS modified_total,
         count(dl.notes) FILTER (WHERE dl.notes IN ('Modified', 'StatusChange')) AS modified_count,
         CAST(coalesce(sum(dl.delta_ext_price) FILTER (WHERE dl.notes = 'NewLine'), 0) AS DECIMAL(28,4)) AS new_order_total,
         count(dl.notes) FILTER (WHERE dl.notes = 'NewLine') AS new_order_count,
         CAST(coalesce(sum(dl.delta_ext_price), 0) AS DECIMAL(38,4)) AS all_classes_total
  FROM open_totals t LEFT JOIN deltas dl USING (snapshot_date)
  GROUP BY t.snapshot_date, t.total
)
