WITH ch AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, (CAST(('0x' || split_part(source.lsn, '/', 1)) AS BIGINT) * 4294967296 + CAST(('0x' || split_part(source.lsn, '/', 2)) AS BIGINT)) AS position FROM (SELECT DISTINCT * FROM order_cdc)), chk AS (SELECT * FROM ch WHERE id IS NOT NULL), l AS (SELECT id, arg_max(struct_pack(op := op, a := after), position) AS x FROM chk WHERE source.ts_ms <= 1742169600000 GROUP BY 1)
SELECT id, x.a.status AS status, x.a.amount AS amount, x.a.created_at AS created_at, x.a.coupon AS coupon FROM l WHERE x.op <> 'd'
