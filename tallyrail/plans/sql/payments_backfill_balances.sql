WITH combined AS (
    SELECT from_account, gbp_amount, true AS from_topic
    FROM triaged_payments
    WHERE verdict = 'routed' AND amount IS NOT NULL
    UNION ALL
    SELECT from_account, gbp_amount, false
    FROM accepted_payments AS recorded
    WHERE NOT EXISTS (SELECT 1 FROM triaged_payments AS sent
                      WHERE sent.payment_id = recorded.payment_id AND sent.payment_id <> '')
)
SELECT from_account AS account_id,
       count(*) FILTER (from_topic) AS topic_payments,
       count(*) FILTER (NOT from_topic) AS backfilled_payments,
       sum(gbp_amount)::BIGINT AS balance
FROM combined
WHERE from_account IS NOT NULL
GROUP BY ALL
