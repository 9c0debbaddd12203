WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT so.order_id, so.user_id,
 (SELECT arg_max(name, updated_at) FROM accounts a WHERE a.user_id = so.user_id AND a.updated_at <= so.event_time AND name IS NOT NULL) AS name,
 (SELECT arg_max(email, updated_at) FROM accounts a WHERE a.user_id = so.user_id AND a.updated_at <= so.event_time AND email IS NOT NULL) AS email,
 (SELECT arg_max(home_country, updated_at) FROM accounts a WHERE a.user_id = so.user_id AND a.updated_at <= so.event_time AND home_country IS NOT NULL) AS home_country,
 (SELECT arg_max(segment, updated_at) FROM accounts a WHERE a.user_id = so.user_id AND a.updated_at <= so.event_time AND segment IS NOT NULL) AS segment
FROM so
