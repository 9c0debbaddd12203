WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), seg AS (SELECT DISTINCT user_id, updated_at, segment FROM accounts WHERE segment IS NOT NULL),
o AS (SELECT so.*, (SELECT arg_max(segment, updated_at) FROM seg WHERE seg.user_id = so.user_id AND seg.updated_at <= so.event_time) AS segment FROM so)
SELECT CAST(event_time AS DATE) AS day, segment, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue,
  count(DISTINCT user_id) AS users FROM o GROUP BY 1, 2
