WITH cp AS (SELECT DISTINCT ON (txn_id) * FROM card_payments), r AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY event_time, txn_id) AS rn FROM cp)
SELECT txn_id, card_id, max(amount) OVER w AS max_amount,
  (max(struct_pack(a := amount, n := -rn, t := txn_id)) OVER w).t AS max_txn
FROM r WINDOW w AS (PARTITION BY card_id ORDER BY event_time, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
