WITH ch AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, (CAST(('0x' || split_part(source.lsn, '/', 1)) AS BIGINT) * 4294967296 + CAST(('0x' || split_part(source.lsn, '/', 2)) AS BIGINT)) AS position FROM (SELECT DISTINCT * FROM order_cdc)), chk AS (SELECT * FROM ch WHERE id IS NOT NULL), r AS (SELECT *, CASE WHEN regexp_full_match(source."table", 'public\.orders_[0-9]{2}') THEN 'orders' ELSE regexp_replace(source."table", '^[^.]*\.', '') END AS target FROM chk),
l AS (SELECT target, id, arg_max(struct_pack(op := op, t := source."table", a := after), position) AS x FROM r GROUP BY 1, 2)
SELECT target, id, x.t AS source_table, x.a.status AS status, x.a.amount AS amount FROM l WHERE x.op <> 'd'
