WITH t AS (SELECT DISTINCT * FROM ticks WHERE price IS NOT NULL),
s AS (SELECT symbol, avg(volume) AS mv, stddev_samp(volume) AS sv FROM t GROUP BY 1),
w AS (SELECT t.*, s.mv, s.sv, avg(price) OVER (PARTITION BY t.symbol ORDER BY rowtime, price, volume ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20 FROM t JOIN s USING (symbol))
SELECT symbol, rowtime, price, volume, sma_20, CASE WHEN sv IS NOT NULL AND sv <> 0 THEN (price / sma_20 - 1) * tanh((volume - mv) / sv) END AS signal FROM w
