WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT CAST(event_time AS DATE) AS day, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM so GROUP BY 1
