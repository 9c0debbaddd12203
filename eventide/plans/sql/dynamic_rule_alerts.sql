WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), r AS (SELECT DISTINCT * FROM alert_rules),
v AS (SELECT so.order_id, so.amount, so.quantity, so.ship_country, r.*, row_number() OVER (PARTITION BY so.order_id, r.rule_id ORDER BY r.version_time DESC) AS rn
  FROM so JOIN r ON r.version_time <= so.event_time),
e AS (SELECT *, CAST(CASE metric WHEN 'amount' THEN amount WHEN 'quantity' THEN quantity END AS DECIMAL(38,2)) AS value FROM v WHERE rn = 1)
SELECT order_id, rule_id, version_time, severity, value FROM e WHERE enabled AND (country IS NULL OR country = ship_country)
  AND coalesce(CASE comparator WHEN '>' THEN value > threshold WHEN '>=' THEN value >= threshold WHEN '<' THEN value < threshold END, false)
