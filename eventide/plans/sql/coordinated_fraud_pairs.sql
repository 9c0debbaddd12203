WITH cp AS (SELECT DISTINCT ON (txn_id) * FROM card_payments), p AS (SELECT * FROM cp WHERE amount >= 1000 AND lat IS NOT NULL AND lon IS NOT NULL),
j AS (SELECT a.merchant_id, a.txn_id AS txn_a, b.txn_id AS txn_b, a.user_id AS user_a, b.user_id AS user_b,
  abs(epoch_us(b.event_time) - epoch_us(a.event_time)) / 1e6 AS seconds_apart,
  2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
  FROM p a JOIN p b ON a.merchant_id = b.merchant_id AND a.txn_id < b.txn_id AND a.user_id <> b.user_id
  AND abs(epoch_us(b.event_time) - epoch_us(a.event_time)) <= 300000000)
SELECT * FROM j WHERE distance_km > 1000
