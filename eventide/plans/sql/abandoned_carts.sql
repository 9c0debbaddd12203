WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL)
SELECT c.action_id, c.user_id, c.product_id, c.event_time AS cart_time, c.event_time + INTERVAL 1 HOUR AS expired_at
FROM uac c WHERE c.action = 'add_to_cart' AND NOT EXISTS (SELECT 1 FROM uac p WHERE p.user_id = c.user_id
 AND p.action = 'purchase' AND p.event_time > c.event_time AND p.event_time <= c.event_time + INTERVAL 1 HOUR)
