WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT order_id, 'big' AS tag FROM so WHERE amount >= 1000
UNION ALL SELECT order_id, 'foreign_currency' FROM so WHERE upper(trim(currency)) <> 'USD'
UNION ALL SELECT order_id, 'missing_amount' FROM so WHERE amount IS NULL
