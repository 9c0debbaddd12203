WITH o AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM shop_orders
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM o GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INT) AS weeks_after, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM o JOIN f USING (user_id) JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
