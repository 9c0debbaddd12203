WITH h AS (SELECT user_id, date_trunc('hour', event_time) AS hour, count(*) AS events, coalesce(sum(amount), 0) AS spend
  FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL GROUP BY 1, 2),
s AS (SELECT h.user_id, hour, events, spend, arg_max(a.segment, (a.updated_at, a.segment)) FILTER (WHERE a.segment IS NOT NULL) AS segment
  FROM h JOIN accounts a ON a.user_id = h.user_id AND a.updated_at <= hour GROUP BY 1, 2, 3, 4)
SELECT CAST(hour AS DATE) AS day, segment, CAST(sum(events) AS BIGINT) AS total_events, sum(spend) AS total_spend FROM s GROUP BY 1, 2
