WITH cp AS (SELECT DISTINCT ON (txn_id) * FROM card_payments), r AS (SELECT *, (row_number() OVER (PARTITION BY card_id ORDER BY event_time, txn_id) - 1) // 5 + 1 AS block_no,
  row_number() OVER (PARTITION BY card_id ORDER BY event_time, txn_id) AS pos FROM cp)
SELECT card_id, CAST(block_no AS BIGINT) AS block_no, arg_min(txn_id, pos) AS first_txn, arg_max(txn_id, pos) AS last_txn, avg(CAST(amount AS DOUBLE)) AS avg_amount
FROM r GROUP BY 1, 2 HAVING count(*) = 5
