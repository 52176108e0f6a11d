WITH amounts AS (
    SELECT 'balance' AS store_name, from_account AS store_key, gbp_amount AS amount, sent_at
    FROM triaged_payments WHERE verdict = 'routed'
    UNION ALL
    SELECT 'totalAmount', sales_type, net_amount, sent_at FROM triaged_sales WHERE verdict = 'routed'
)
SELECT store_name, store_key,
       (sum(amount) FILTER (sent_at < TIMESTAMP '2024-03-18'))::BIGINT AS carried_amount,
       (sum(amount) FILTER (sent_at >= TIMESTAMP '2024-03-18'))::BIGINT AS kept_amount,
       sum(amount)::BIGINT AS total
FROM amounts
WHERE store_key IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
