WITH t AS (SELECT DISTINCT *, CAST(rowtime AS DATE) AS day FROM ticks WHERE price IS NOT NULL AND NOT isnan(price)),
w AS (SELECT *, first_value(price) OVER (PARTITION BY symbol, day
                                         ORDER BY rowtime DESC, price DESC, volume DESC NULLS LAST) AS last_price FROM t),
s AS (SELECT *, last_price <> 0 AND round(abs(price - last_price) / last_price, 6) > 0.02 AS away FROM w)
SELECT symbol, day, last_price, count(*) AS ticks, count(*) FILTER (WHERE away) AS strays,
       min(price) FILTER (WHERE away) AS lowest, max(price) FILTER (WHERE away) AS highest
FROM s GROUP BY 1, 2, 3
