WITH s AS (SELECT user_id, arg_max(segment, (updated_at, segment)) FILTER (WHERE segment IS NOT NULL) AS segment FROM accounts GROUP BY 1),
a AS (SELECT user_id, count(*) AS actions, max(event_time) AS last_seen FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) GROUP BY 1),
o AS (SELECT user_id, count(*) AS orders, coalesce(sum(amount), 0) AS spend, max(event_time) AS last_order FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) GROUP BY 1),
p AS (SELECT user_id, count(*) AS payments, max(amount) AS largest_payment FROM (SELECT DISTINCT ON (txn_id) * FROM card_payments) GROUP BY 1)
SELECT user_id, segment, coalesce(actions, 0) AS actions, last_seen, coalesce(orders, 0) AS orders, coalesce(spend, 0) AS spend, last_order,
  coalesce(payments, 0) AS payments, largest_payment
FROM s FULL JOIN a USING (user_id) FULL JOIN o USING (user_id) FULL JOIN p USING (user_id)
