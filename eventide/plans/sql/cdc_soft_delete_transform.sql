WITH ch AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, (CAST(('0x' || split_part(source.lsn, '/', 1)) AS BIGINT) * 4294967296 + CAST(('0x' || split_part(source.lsn, '/', 2)) AS BIGINT)) AS position FROM (SELECT DISTINCT * FROM order_cdc)), chk AS (SELECT * FROM ch WHERE id IS NOT NULL), f AS (SELECT *, op <> 'd' AND coalesce(after.amount >= 100, false) AS passes FROM chk),
g AS (SELECT id, arg_max(after, position) FILTER (WHERE passes) AS p, arg_max(passes, position) AS lp FROM f GROUP BY 1)
SELECT id, p.status AS status, p.amount AS amount, NOT lp AS is_deleted FROM g WHERE p IS NOT NULL
