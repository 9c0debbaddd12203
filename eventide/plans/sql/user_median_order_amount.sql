WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders) SELECT user_id, count(*) AS n, median(CAST(amount AS DOUBLE)) AS median FROM so WHERE amount IS NOT NULL GROUP BY 1
