WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), cp AS (SELECT DISTINCT ON (txn_id) * FROM card_payments), o AS (SELECT user_id, date_trunc('hour', event_time) AS window_start, count(*) AS orders FROM so GROUP BY 1, 2),
p AS (SELECT user_id, date_trunc('hour', event_time) AS window_start, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS paid FROM cp GROUP BY 1, 2)
SELECT user_id, window_start, orders, payments, paid FROM o JOIN p USING (user_id, window_start)
