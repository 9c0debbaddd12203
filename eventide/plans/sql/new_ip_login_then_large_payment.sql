WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), cp AS (SELECT DISTINCT ON (txn_id) * FROM card_payments), f AS (SELECT user_id, ip, min(struct_pack(t := event_time, i := action_id)) AS first FROM uac WHERE ip IS NOT NULL GROUP BY 1, 2),
l AS (SELECT u.* FROM uac u JOIN f ON u.user_id = f.user_id AND u.ip = f.ip AND f.first = struct_pack(t := u.event_time, i := u.action_id) WHERE u.action = 'login_success')
SELECT l.user_id, l.action_id AS login_id, cp.txn_id, l.ip, (epoch_us(cp.event_time) - epoch_us(l.event_time)) / 1e6 AS seconds_after
FROM l JOIN cp ON l.user_id = cp.user_id AND cp.amount >= 1000 AND cp.event_time >= l.event_time AND cp.event_time <= l.event_time + INTERVAL 10 MINUTE
