WITH ch AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, (CAST(('0x' || split_part(source.lsn, '/', 1)) AS BIGINT) * 4294967296 + CAST(('0x' || split_part(source.lsn, '/', 2)) AS BIGINT)) AS position FROM (SELECT DISTINCT * FROM order_cdc)), s AS (SELECT after.status AS status, after.amount AS amount, 1 AS sign FROM ch WHERE op IN ('r','c','u')
  UNION ALL SELECT before.status, before.amount, -1 FROM ch WHERE op IN ('u','d'))
SELECT status, CAST(sum(sign) AS BIGINT) AS orders, CAST(sum(sign * amount) AS DECIMAL(38,2)) AS amount FROM s GROUP BY 1 HAVING sum(sign) <> 0
