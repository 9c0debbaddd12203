WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), f AS (SELECT user_id, ip, min(struct_pack(t := event_time, i := action_id)) AS first FROM uac WHERE ip IS NOT NULL GROUP BY 1, 2),
l AS (SELECT u.* FROM uac u JOIN f ON u.user_id = f.user_id AND u.ip = f.ip AND f.first = struct_pack(t := u.event_time, i := u.action_id) WHERE u.action = 'login_success'),
p AS (SELECT l.user_id, l.event_time AS login_time, l.ip, l.action_id AS lid,
   (SELECT min(struct_pack(t := x.event_time, i := x.action_id)) FROM uac x WHERE x.user_id = l.user_id AND x.action = 'password_change' AND struct_pack(t := x.event_time, i := x.action_id) > struct_pack(t := l.event_time, i := l.action_id)) AS pw FROM l),
c AS (SELECT p.*, (SELECT min(struct_pack(t := x.event_time, i := x.action_id)) FROM uac x WHERE x.user_id = p.user_id AND x.action IN ('email_change', 'phone_change') AND struct_pack(t := x.event_time, i := x.action_id) > p.pw) AS ct FROM p WHERE pw.t - login_time <= INTERVAL 5 MINUTE),
b AS (SELECT c.*, (SELECT min(struct_pack(t := x.event_time, i := x.action_id, a := x.amount)) FROM uac x WHERE x.user_id = c.user_id AND x.action = 'purchase' AND x.amount >= 500 AND struct_pack(t := x.event_time, i := x.action_id) > c.ct) AS bp FROM c WHERE ct.t - pw.t <= INTERVAL 10 MINUTE)
SELECT user_id, login_time, ip, pw.t AS password_time, ct.t AS contact_time, bp.t AS purchase_time, bp.a AS amount FROM b WHERE bp.t - ct.t <= INTERVAL 24 HOUR
