WITH cp AS (SELECT DISTINCT ON (txn_id) * FROM card_payments), fx AS (SELECT currency, arg_max(rate, update_time) AS rate FROM fx_rates GROUP BY 1)
SELECT cp.txn_id, cp.currency, fx.rate, cp.amount * fx.rate AS amount_usd FROM cp LEFT JOIN fx USING (currency)
