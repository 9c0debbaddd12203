WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), n AS (SELECT *, lead(action) OVER w AS na, lead(product_id) OVER w AS np, lead(action_id) OVER w AS cart_id,
  lead(event_time) OVER w AS nt FROM uac WINDOW w AS (PARTITION BY user_id ORDER BY event_time, action_id))
SELECT user_id, action_id AS view_id, cart_id, product_id, (epoch_us(nt) - epoch_us(event_time)) / 1e6 AS seconds_between
FROM n WHERE action = 'view' AND product_id IS NOT NULL AND na = 'add_to_cart' AND np = product_id
