WITH p AS (SELECT DISTINCT ON (txn_id) * FROM card_payments WHERE amount < 10)
SELECT a.card_id, a.txn_id AS txn_1, b.txn_id AS txn_2, c.txn_id AS txn_3, a.amount + b.amount + c.amount AS total
FROM p a JOIN p b ON a.card_id = b.card_id AND (b.event_time, b.txn_id) > (a.event_time, a.txn_id)
JOIN p c ON a.card_id = c.card_id AND (c.event_time, c.txn_id) > (b.event_time, b.txn_id)
WHERE c.event_time < a.event_time + INTERVAL 10 MINUTE
