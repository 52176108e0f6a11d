SELECT seq, from_account AS account_id, gbp_amount,
       (sum(gbp_amount) OVER (PARTITION BY from_account ORDER BY seq))::BIGINT AS balance
FROM accepted_payments
WHERE from_account IS NOT NULL
