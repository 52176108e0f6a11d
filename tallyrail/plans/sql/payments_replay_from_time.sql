WITH restarts AS (
    SELECT partition_id, min(msg_offset) AS restart_offset
    FROM payment_messages
    WHERE sent_at >= TIMESTAMP '2024-03-12 10:30:00'
    GROUP BY ALL
)
SELECT from_account AS account_id, count(*) AS payments, sum(gbp_amount)::BIGINT AS balance
FROM triaged_payments
JOIN restarts USING (partition_id)
WHERE msg_offset >= restart_offset
  AND verdict = 'routed' AND from_account IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
