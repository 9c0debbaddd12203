WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions), a AS (SELECT user_id, lower(trim(action)) AS action, product_id FROM ua),
per AS (SELECT user_id, action, count(*) AS c FROM a GROUP BY 1, 2)
SELECT p.user_id, p.views, p.purchases, d.distinct_products, p.action_counts FROM
 (SELECT user_id, CAST(coalesce(sum(c) FILTER (WHERE action = 'view'), 0) AS BIGINT) AS views,
         CAST(coalesce(sum(c) FILTER (WHERE action = 'purchase'), 0) AS BIGINT) AS purchases,
         map_from_entries(list(struct_pack(k := action, v := c))) AS action_counts FROM per GROUP BY 1) p
JOIN (SELECT user_id, count(DISTINCT product_id) AS distinct_products FROM a GROUP BY 1) d USING (user_id)
