WITH o AS (SELECT DISTINCT ON (order_id) order_id, user_id, event_time FROM shop_orders),
u AS (SELECT * FROM accounts UNION ALL SELECT * FROM account_syncs)
SELECT order_id, o.user_id,
       arg_max(u.name, (u.updated_at, u.name)) FILTER (WHERE u.name IS NOT NULL) AS name,
       arg_max(u.email, (u.updated_at, u.email)) FILTER (WHERE u.email IS NOT NULL) AS email,
       arg_max(u.home_country, (u.updated_at, u.home_country)) FILTER (WHERE u.home_country IS NOT NULL) AS home_country,
       arg_max(u.segment, (u.updated_at, u.segment)) FILTER (WHERE u.segment IS NOT NULL) AS segment
FROM o LEFT JOIN u ON u.user_id = o.user_id AND u.updated_at <= o.event_time GROUP BY 1, 2
