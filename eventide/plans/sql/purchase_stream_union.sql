SELECT 'app' AS stream, action_id AS id, user_id, amount, event_time FROM user_actions
WHERE lower(trim(action)) = 'purchase'
UNION ALL SELECT 'orders', order_id, user_id, amount, event_time FROM shop_orders
