WITH uac AS (SELECT * REPLACE (lower(trim(action)) AS action) FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL), c AS (SELECT date_trunc('hour', event_time) AS window_start, product_id, count(*) AS purchases
  FROM uac WHERE action = 'purchase' AND product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY purchases DESC, product_id) AS rank FROM c)
SELECT window_start, CAST(rank AS INTEGER) AS rank, product_id, purchases FROM r WHERE rank <= 3
