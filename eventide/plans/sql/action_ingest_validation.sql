WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions), a AS (SELECT *, lower(trim(action)) AS action_norm FROM ua),
r AS (SELECT action_id, action_norm, CAST(event_time AS DATE) AS event_date,
  CASE WHEN event_time IS NULL THEN 'null_event_time'
       WHEN action_norm NOT IN ('view','search','add_to_cart','remove_from_cart','purchase','login_success','login_fail','logout','password_change','email_change','phone_change') THEN 'unknown_action'
       WHEN props IS NOT NULL AND NOT coalesce((CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END), false) THEN 'bad_props' END AS reason FROM a)
SELECT action_id, action_norm, event_date, reason IS NULL AS valid, reason FROM r
