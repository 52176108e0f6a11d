SELECT seq, payment_id, from_account, rails, amount AS usd_amount, gbp_amount
FROM accepted_payments
WHERE currency = 'USD'
