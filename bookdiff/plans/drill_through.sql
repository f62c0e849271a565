WITH @snapshot_ctes
SELECT d.*,
  CASE WHEN hp.cur_present THEN hp.cur_customer_id ELSE hp.prev_customer_id END AS customer_id, c.customer_name,
  CASE WHEN hp.cur_present THEN hp.cur_inventory_id ELSE hp.prev_inventory_id END AS inventory_id,
  i.description AS item_description,
  CASE WHEN hp.cur_present THEN hp.cur_warehouse_id ELSE hp.prev_warehouse_id END AS warehouse_id,
  hp.prev_open_qty, hp.prev_unit_price, hp.prev_ext_price, hp.prev_status,
  hp.cur_open_qty, hp.cur_unit_price, hp.cur_ext_price, hp.cur_status
FROM deltas d JOIN hist_pairs hp USING (snapshot_date, order_nbr, line_nbr)
LEFT JOIN customer_master c ON c.customer_id = CASE WHEN hp.cur_present THEN hp.cur_customer_id ELSE hp.prev_customer_id END
LEFT JOIN item_master i ON i.inventory_id = CASE WHEN hp.cur_present THEN hp.cur_inventory_id ELSE hp.prev_inventory_id END
