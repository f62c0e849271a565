WITH @snapshot_ctes
, canon AS (
  SELECT s.*, r2.order_status AS canon_status FROM order_snapshot s
  JOIN (SELECT DISTINCT order_status AS raw_status, CASE lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g'))
              WHEN 'open' THEN 'Open' WHEN 'credit hold' THEN 'Credit Hold'
              WHEN 'back order' THEN 'Back Order' WHEN 'shipped' THEN 'Shipped'
              WHEN 'canceled' THEN 'Canceled'
              ELSE regexp_replace(order_status, '^\s+|\s+$', '', 'g') END AS order_status FROM order_snapshot) r2
    ON r2.raw_status IS NOT DISTINCT FROM s.order_status),
keyed AS (
  SELECT snapshot_date, order_nbr, line_nbr,
    bool_or(CAST(loaded_at AS DATE) = snapshot_date) AS has_on_time,
    bool_and(CAST(loaded_at AS DATE) > snapshot_date) AS all_late,
    arg_max_null((inventory_id, order_qty, open_qty, unit_price, ext_price, customer_id, order_date, requested_ship_date,
             warehouse_id, salesperson_id, canon_status, business_unit), (loaded_at, load_id)) AS res,
    arg_max_null(CAST(loaded_at AS DATE), (loaded_at, load_id)) AS res_day,
    arg_max_null((inventory_id, order_qty, open_qty, unit_price, ext_price, customer_id, order_date, requested_ship_date,
             warehouse_id, salesperson_id, canon_status, business_unit), (loaded_at, load_id))
      FILTER (WHERE CAST(loaded_at AS DATE) = snapshot_date) AS last_on_time
  FROM canon GROUP BY 1, 2, 3)
SELECT k.snapshot_date, count(*) FILTER (WHERE has_on_time) AS on_time_keys,
  count(*) FILTER (WHERE NOT has_on_time AND all_late) AS added_later,
  count(*) FILTER (WHERE has_on_time AND res_day > k.snapshot_date AND res IS DISTINCT FROM last_on_time) AS restated,
  any_value(l.loads) AS loads, any_value(l.last_loaded_at) AS last_loaded_at
FROM keyed k JOIN (SELECT snapshot_date, count(DISTINCT load_id) AS loads, max(loaded_at) AS last_loaded_at
                   FROM order_snapshot GROUP BY 1) l USING (snapshot_date)
GROUP BY k.snapshot_date
