WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), t AS (SELECT user_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total FROM so GROUP BY 1),
seg AS (SELECT user_id, arg_max(segment, updated_at) AS segment FROM accounts WHERE segment IS NOT NULL GROUP BY 1),
j AS (SELECT t.*, seg.segment FROM t JOIN seg USING (user_id)),
a AS (SELECT segment, avg(CAST(total AS DOUBLE)) AS segment_avg FROM j GROUP BY 1)
SELECT j.user_id, j.segment, j.total, a.segment_avg FROM j JOIN a USING (segment) WHERE CAST(j.total AS DOUBLE) > a.segment_avg
