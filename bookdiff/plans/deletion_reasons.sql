WITH @snapshot_ctes,
states AS (@lifecycle_states),
deleted AS (SELECT d.*, dt.prev_date FROM deltas d JOIN dates dt USING (snapshot_date) WHERE d.notes = 'DeletedLine'),
later AS (
  SELECT d.snapshot_date, d.order_nbr, d.line_nbr, min(r.snapshot_date) AS back_on
  FROM deleted d JOIN resolved r ON r.order_nbr = d.order_nbr AND r.line_nbr = d.line_nbr AND r.snapshot_date > d.snapshot_date
  GROUP BY 1, 2, 3)
SELECT d.snapshot_date, d.order_nbr, d.line_nbr,
  CASE WHEN c.order_status = 'Canceled' AND p.order_status = 'Canceled' THEN 'canceled_again'
       WHEN c.order_nbr IS NOT NULL THEN 'canceled'
       WHEN l.back_on IS NOT NULL THEN 'returned'
       WHEN s.is_terminal THEN 'closed' ELSE 'removed' END AS reason,
  CASE WHEN c.order_nbr IS NULL THEN l.back_on END AS returned_on, p.customer_id, p.business_unit, d.delta_ext_price
FROM deleted d
JOIN resolved p ON p.order_nbr = d.order_nbr AND p.line_nbr = d.line_nbr AND p.snapshot_date = d.prev_date
JOIN states s ON s.order_nbr = d.order_nbr AND s.line_nbr = d.line_nbr AND s.snapshot_date = d.prev_date
LEFT JOIN resolved c ON c.order_nbr = d.order_nbr AND c.line_nbr = d.line_nbr AND c.snapshot_date = d.snapshot_date
LEFT JOIN later l ON l.order_nbr = d.order_nbr AND l.line_nbr = d.line_nbr AND l.snapshot_date = d.snapshot_date
