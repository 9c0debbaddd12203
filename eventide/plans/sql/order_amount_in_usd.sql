WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), o AS (SELECT *, upper(trim(currency)) AS cur FROM so),
m AS (SELECT o.order_id, o.cur AS currency, o.amount, (SELECT arg_max(rate, update_time) FROM fx_rates f WHERE f.currency = o.cur AND f.update_time <= o.event_time) AS rate FROM o)
SELECT order_id, currency, rate, amount * rate AS amount_usd FROM m WHERE rate IS NOT NULL
