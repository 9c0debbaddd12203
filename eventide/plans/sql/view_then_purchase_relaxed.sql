WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), pairs AS (SELECT v.action_id AS view_id, p.action_id AS purchase_id, v.user_id, v.product_id,
   row_number() OVER (PARTITION BY v.action_id ORDER BY p.event_time, p.action_id) AS rn, p.event_time - v.event_time AS d
  FROM uac v JOIN uac p ON v.user_id = p.user_id AND v.product_id = p.product_id AND p.action = 'purchase'
   AND (p.event_time > v.event_time OR (p.event_time = v.event_time AND p.action_id > v.action_id))
  WHERE v.action = 'view' AND v.product_id IS NOT NULL)
SELECT view_id, purchase_id, user_id, product_id FROM pairs WHERE rn = 1 AND d <= INTERVAL 1 DAY
