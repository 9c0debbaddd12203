SELECT 'action_id' AS column_name, count(*) AS rows, count(*) - count(action_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE action_id < 0) AS BIGINT) AS negatives, count(DISTINCT action_id) AS distinct_values FROM user_actions
UNION ALL SELECT 'user_id' AS column_name, count(*) AS rows, count(*) - count(user_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE user_id < 0) AS BIGINT) AS negatives, count(DISTINCT user_id) AS distinct_values FROM user_actions
UNION ALL SELECT 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE product_id < 0) AS BIGINT) AS negatives, count(DISTINCT product_id) AS distinct_values FROM user_actions
UNION ALL SELECT 'action' AS column_name, count(*) AS rows, count(*) - count(action) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(action, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS negatives, count(DISTINCT action) AS distinct_values FROM user_actions
UNION ALL SELECT 'amount' AS column_name, count(*) AS rows, count(*) - count(amount) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negatives, count(DISTINCT amount) AS distinct_values FROM user_actions
UNION ALL SELECT 'event_time' AS column_name, count(*) AS rows, count(*) - count(event_time) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS negatives, count(DISTINCT event_time) AS distinct_values FROM user_actions
UNION ALL SELECT 'arrival_time' AS column_name, count(*) AS rows, count(*) - count(arrival_time) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS negatives, count(DISTINCT arrival_time) AS distinct_values FROM user_actions
UNION ALL SELECT 'source' AS column_name, count(*) AS rows, count(*) - count(source) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(source, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS negatives, count(DISTINCT source) AS distinct_values FROM user_actions
UNION ALL SELECT 'device' AS column_name, count(*) AS rows, count(*) - count(device) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(device, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS negatives, count(DISTINCT device) AS distinct_values FROM user_actions
UNION ALL SELECT 'ip' AS column_name, count(*) AS rows, count(*) - count(ip) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(ip, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS negatives, count(DISTINCT ip) AS distinct_values FROM user_actions
UNION ALL SELECT 'props' AS column_name, count(*) AS rows, count(*) - count(props) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(props, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS negatives, count(DISTINCT props) AS distinct_values FROM user_actions
