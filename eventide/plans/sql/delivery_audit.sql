WITH c AS (SELECT id, count(*) AS n FROM delivered_ids GROUP BY 1)
SELECT min(id) AS min_id, max(id) AS max_id, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_ids, count(*) FILTER (WHERE n > 1) AS duplicated_ids,
  CAST(sum(n) AS BIGINT) - count(*) AS extra_deliveries, max(id) - min(id) + 1 - count(*) AS missing_ids,
  count(*) FILTER (WHERE n > 1) = 0 AND max(id) - min(id) + 1 - count(*) = 0 AS passed FROM c
