SELECT from_account AS account_id, count(*) AS payments, sum(gbp_amount)::BIGINT AS balance
FROM accepted_payments
WHERE from_account IS NOT NULL
GROUP BY ALL
