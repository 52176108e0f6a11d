WITH sides AS (
    SELECT from_account AS account_id, gbp_amount AS sent, 0 AS received FROM accepted_payments
    UNION ALL
    SELECT to_account, 0, gbp_amount FROM accepted_payments
)
SELECT account_id, sum(sent)::BIGINT AS sent_amount, sum(received)::BIGINT AS received_amount,
       (sum(received) - sum(sent))::BIGINT AS net_amount
FROM sides
WHERE account_id IS NOT NULL
GROUP BY ALL
