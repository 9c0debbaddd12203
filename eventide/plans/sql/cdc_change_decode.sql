WITH ch AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, (CAST(('0x' || split_part(source.lsn, '/', 1)) AS BIGINT) * 4294967296 + CAST(('0x' || split_part(source.lsn, '/', 2)) AS BIGINT)) AS position FROM (SELECT DISTINCT * FROM order_cdc))
SELECT position, '+I' AS kind, after.id, after.customer_id, after.amount, after.status, after.coupon, source."table" AS source_table FROM ch WHERE op IN ('r', 'c')
UNION ALL SELECT position, '-U', before.id, before.customer_id, before.amount, before.status, before.coupon, source."table" FROM ch WHERE op = 'u'
UNION ALL SELECT position, '+U', after.id, after.customer_id, after.amount, after.status, after.coupon, source."table" FROM ch WHERE op = 'u'
UNION ALL SELECT position, '-D', before.id, before.customer_id, before.amount, before.status, before.coupon, source."table" FROM ch WHERE op = 'd'
