WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), h AS (SELECT so.*, (SELECT arg_max(home_country, updated_at) FROM accounts a WHERE a.user_id = so.user_id AND a.updated_at <= so.event_time AND home_country IS NOT NULL) AS home FROM so),
s AS (SELECT *, count(*) OVER w AS orders_so_far, CAST(coalesce(sum(amount) OVER w, 0) AS DECIMAL(38,2)) AS gmv_so_far,
  CAST(floor((epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, order_id))) / 1000) AS BIGINT) AS ms_since_prev,
  avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY user_id ORDER BY event_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mean
  FROM h WINDOW w AS (PARTITION BY user_id ORDER BY event_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, CAST((CASE WHEN coalesce(ms_since_prev < 5000, false) THEN 30 ELSE 0 END) + (CASE WHEN coalesce(CAST(amount AS DOUBLE) > prior_mean * 10, false) THEN 40 ELSE 0 END)
  + (CASE WHEN ship_country IS NOT NULL AND (home IS NULL OR ship_country <> home) THEN 20 ELSE 0 END) AS INTEGER) AS points FROM s)
SELECT order_id, user_id, event_time, orders_so_far, gmv_so_far, ms_since_prev, points, points > 70 AS alert, coalesce(ms_since_prev < 1000, false) AS anomaly FROM p
