WITH c AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, CAST('0x' || split_part(source.lsn, '/', 1) AS BIGINT) * 4294967296 + CAST('0x' || split_part(source.lsn, '/', 2) AS BIGINT) AS position FROM order_cdc),
l AS (SELECT id, arg_max(struct_pack(op := op, a := after), position) AS x FROM c WHERE id IS NOT NULL AND position IS NOT NULL GROUP BY 1)
SELECT x.a.customer_id AS customer_id, count(*) AS open_orders, coalesce(sum(x.a.amount), 0) AS open_amount, max(x.a.amount) AS largest_amount, min(x.a.created_at) AS oldest_order
FROM l WHERE x.op <> 'd' AND x.a.status IN ('pending', 'paid') GROUP BY 1
