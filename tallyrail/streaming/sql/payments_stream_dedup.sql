WITH once AS (
    SELECT DISTINCT payment_id, amount, currency, to_account, from_account, rails, gbp_amount,
                    if(payment_id <> '', NULL, seq) AS anonymous_seq
    FROM accepted_payments
)
SELECT from_account AS account_id, count(*) AS payments, sum(gbp_amount)::BIGINT AS balance
FROM once
WHERE from_account IS NOT NULL
GROUP BY ALL
