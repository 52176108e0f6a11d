SELECT from_account AS account_id,
       (sum(gbp_amount) FILTER (sent_at < TIMESTAMP '2024-03-12'))::BIGINT AS handover_balance,
       count(*) AS payments, sum(gbp_amount)::BIGINT AS balance
FROM triaged_payments
WHERE verdict = 'routed' AND from_account IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
