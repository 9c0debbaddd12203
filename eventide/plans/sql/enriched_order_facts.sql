WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), pv AS (SELECT DISTINCT product_id, version_time, category, price, active FROM product_versions),
m AS (SELECT so.*,
  (SELECT arg_max(struct_pack(category := category, price := price, active := active), version_time) FROM pv WHERE pv.product_id = so.product_id AND pv.version_time <= so.event_time) AS v,
  (SELECT arg_max(rate, update_time) FROM fx_rates f WHERE f.currency = upper(trim(so.currency)) AND f.update_time <= so.event_time) AS rate,
  (SELECT arg_max(segment, updated_at) FROM accounts a WHERE a.user_id = so.user_id AND a.updated_at <= so.event_time AND segment IS NOT NULL) AS segment FROM so)
SELECT order_id, user_id, lower(trim(v.category)) AS category, v.price AS unit_price, v.active AS active, amount * rate AS amount_usd, segment FROM m
