WITH cp AS (SELECT DISTINCT ON (txn_id) * FROM card_payments), g AS (SELECT *, coalesce(sum(CASE WHEN amount < 10 THEN 0 ELSE 1 END) OVER (PARTITION BY card_id ORDER BY event_time, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS grp FROM cp),
l AS (SELECT card_id, grp, txn_id AS large_txn, amount AS large_amount, event_time AS large_time FROM g WHERE amount > 1000),
m AS (SELECT l.card_id, l.large_txn, l.large_amount, l.large_time, arg_min(s.txn_id, struct_pack(t := s.event_time, i := s.txn_id)) AS first_small_txn, count(*) AS small_count
  FROM g s JOIN l ON s.card_id = l.card_id AND s.grp = l.grp WHERE s.amount < 10 AND epoch_us(l.large_time) - epoch_us(s.event_time) < 600000000 GROUP BY 1, 2, 3, 4)
SELECT card_id, first_small_txn, CAST(small_count AS INTEGER) AS small_count, large_txn, large_amount, large_time FROM m WHERE small_count >= 3
