WITH ua AS (SELECT DISTINCT ON (action_id) * FROM user_actions), p AS (SELECT *, (CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END) AS obj FROM ua)
SELECT action_id,
  CASE WHEN obj AND (CASE WHEN json_valid(props) THEN json_type(props, '$.page') END) = 'VARCHAR' THEN (CASE WHEN json_valid(props) THEN json_extract_string(props, '$.page') END) END AS page,
  CASE WHEN obj AND (CASE WHEN json_valid(props) THEN json_type(props, '$.ref') END) = 'VARCHAR' THEN (CASE WHEN json_valid(props) THEN json_extract_string(props, '$.ref') END) END AS ref,
  CASE WHEN obj AND (CASE WHEN json_valid(props) THEN json_type(props, '$.dwell_ms') END) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST((CASE WHEN json_valid(props) THEN json_extract(props, '$.dwell_ms') END) AS BIGINT) END AS dwell_ms,
  CASE WHEN props IS NULL THEN NULL ELSE coalesce(obj, false) END AS parse_ok
FROM p
