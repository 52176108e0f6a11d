WITH entries AS (
    SELECT sales_type, carried_amount AS amount, 0 AS messages FROM opening_totals
    UNION ALL
    SELECT sales_type, net_amount, 1 FROM triaged_sales
    WHERE verdict = 'routed' AND amount IS NOT NULL
)
SELECT sales_type, sum(amount)::BIGINT AS total, sum(messages)::BIGINT AS messages
FROM entries
GROUP BY ALL
