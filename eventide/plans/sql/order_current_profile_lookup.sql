WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), p AS (SELECT user_id, arg_max(segment, updated_at) FILTER (WHERE segment IS NOT NULL) AS segment,
   arg_max(home_country, updated_at) FILTER (WHERE home_country IS NOT NULL) AS home_country,
   arg_max(email, updated_at) FILTER (WHERE email IS NOT NULL) AS email FROM accounts GROUP BY 1)
SELECT so.order_id, so.user_id, p.segment, p.home_country, lower(trim(p.email)) AS email FROM so LEFT JOIN p USING (user_id)
