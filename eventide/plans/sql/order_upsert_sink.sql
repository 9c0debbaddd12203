SELECT DISTINCT order_id, user_id, amount, currency, event_time FROM shop_orders
