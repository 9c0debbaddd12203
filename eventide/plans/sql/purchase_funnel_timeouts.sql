WITH a AS (SELECT DISTINCT ON (action_id) action_id, user_id, product_id, event_time AS t, lower(trim(action)) AS action
           FROM user_actions WHERE event_time IS NOT NULL AND product_id IS NOT NULL),
v AS (SELECT * FROM a WHERE action = 'view'), c AS (SELECT * FROM a WHERE action = 'add_to_cart'),
p AS (SELECT * FROM a WHERE action = 'purchase'),
vc AS (SELECT v.action_id, min((c.t, c.action_id)) AS cart FROM v JOIN c ON c.user_id = v.user_id AND c.product_id = v.product_id
       AND (c.t, c.action_id) > (v.t, v.action_id) AND c.t <= v.t + INTERVAL 1 DAY GROUP BY 1),
r AS (SELECT v.action_id, v.user_id, v.product_id, v.t, c.t AS cart_time, min(p.t) AS purchase_time
      FROM v LEFT JOIN vc USING (action_id) LEFT JOIN c ON c.action_id = vc.cart[2]
      LEFT JOIN p ON p.user_id = v.user_id AND p.product_id = v.product_id AND (p.t, p.action_id) > (c.t, c.action_id)
                     AND p.t <= v.t + INTERVAL 1 DAY GROUP BY ALL)
SELECT action_id AS view_id, user_id, product_id, t AS view_time, cart_time, purchase_time,
       CASE WHEN purchase_time IS NOT NULL THEN 'purchase' WHEN cart_time IS NOT NULL THEN 'cart' ELSE 'view' END AS reached,
       coalesce(purchase_time, t + INTERVAL 1 DAY) AS closed_at FROM r
