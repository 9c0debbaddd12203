WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions), p AS (SELECT *, CASE WHEN (CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END)
      AND (CASE WHEN json_valid(props) THEN json_type(props, '$.page') END) = 'VARCHAR' THEN (CASE WHEN json_valid(props) THEN json_extract_string(props, '$.page') END) END AS page FROM ua)
SELECT action_id, upper(trim(action)) AS action_upper, page,
  TRY_CAST(nullif(regexp_extract(page, '/p/([0-9]+)', 1), '') AS BIGINT) AS page_product,
  md5(ip) AS ip_md5, strftime(event_time, '%Y-%m-%d') AS event_day, CAST(hour(event_time) AS INTEGER) AS hour,
  device IN ('ios', 'android') AS is_mobile
FROM p
