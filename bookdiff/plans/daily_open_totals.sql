WITH @snapshot_ctes
SELECT snapshot_date, total AS open_order_total FROM open_totals
