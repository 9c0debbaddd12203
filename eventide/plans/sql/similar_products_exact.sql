WITH v AS (SELECT DISTINCT ON (product_id) product_id, active, embedding FROM product_versions ORDER BY product_id, version_time DESC),
s AS (SELECT product_id AS id, CAST(embedding AS DOUBLE[]) AS e FROM v WHERE active AND embedding IS NOT NULL),
p AS (SELECT a.id AS product_id, b.id AS neighbor_id, list_cosine_similarity(a.e, b.e) AS similarity FROM s a JOIN s b ON a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, neighbor_id) AS rank FROM p)
SELECT product_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity FROM r WHERE rank <= 5
