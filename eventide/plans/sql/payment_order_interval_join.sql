WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), cp AS (SELECT DISTINCT ON (txn_id) * FROM card_payments)
SELECT so.order_id, cp.txn_id, so.user_id, (epoch_us(cp.event_time) - epoch_us(so.event_time)) / 1e6 AS seconds_after
FROM so JOIN cp ON so.user_id = cp.user_id AND cp.event_time >= so.event_time AND cp.event_time <= so.event_time + INTERVAL 10 MINUTE
