WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders) SELECT user_id, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS gmv, min(event_time) AS first_order, max(event_time) AS last_order FROM so GROUP BY 1
