WITH v AS (SELECT product_id, arg_max(struct_pack(g := NOT active, e := embedding), struct_pack(t := version_time, g := NOT active, n := embedding IS NOT NULL, e := embedding)) AS v FROM product_versions GROUP BY 1),
c AS (SELECT product_id AS id, v.g AS gone, CAST(v.e AS DOUBLE[]) AS e FROM v WHERE v.e IS NOT NULL),
p AS (SELECT q.id AS product_id, c.id AS replacement_id, m.metric, CASE m.metric WHEN 'l2' THEN list_distance(q.e, c.e) ELSE list_dot_product(q.e, c.e) END AS score
  FROM c q JOIN c ON q.gone AND NOT c.gone CROSS JOIN (VALUES ('l2'), ('dot')) m(metric)),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id, metric ORDER BY CASE metric WHEN 'l2' THEN score ELSE -score END, replacement_id) AS rank FROM p)
SELECT product_id, metric, CAST(rank AS INTEGER) AS rank, replacement_id, score FROM r WHERE rank <= 5
