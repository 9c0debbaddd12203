WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, order_id) AS INTEGER) AS rank, order_id, user_id, amount
FROM so WHERE amount IS NOT NULL ORDER BY amount DESC, order_id LIMIT 100
