WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT CAST(event_time AS DATE) AS day, upper(trim(currency)) AS currency, count(*) AS orders,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount_sum, avg(CAST(amount AS DOUBLE)) AS amount_avg,
       min(amount) AS amount_min, max(amount) AS amount_max
FROM so GROUP BY 1, 2
