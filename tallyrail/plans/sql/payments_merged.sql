SELECT * FROM payments_supported WHERE currency = 'GBP'
UNION ALL
SELECT seq, event_time, payment_id, gbp_amount, 'GBP', to_account, from_account, rails
FROM accepted_payments
WHERE currency = 'USD'
