WITH @snapshot_ctes
, per AS (
  SELECT date_trunc('month', d.snapshot_date)::DATE AS month, hp.prev_customer_id AS customer_id,
         CAST(sum(d.delta_ext_price) AS DECIMAL(38,4)) AS deleted_total, count(*) AS deleted_lines
  FROM deltas d JOIN hist_pairs hp USING (snapshot_date, order_nbr, line_nbr)
  WHERE d.notes = 'DeletedLine' GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, customer_id, deleted_total, deleted_lines FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY deleted_total, customer_id) AS rank FROM per) t
WHERE rank <= 10
