WITH days AS (
    SELECT from_account AS account_id, event_time::DATE AS event_date,
           count(*) AS payments, sum(gbp_amount)::BIGINT AS sent_amount
    FROM accepted_payments
    WHERE from_account IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, event_date, payments,
       (sum(sent_amount) OVER so_far - sent_amount)::BIGINT AS opening,
       sent_amount,
       (sum(sent_amount) OVER so_far)::BIGINT AS closing
FROM days
WINDOW so_far AS (PARTITION BY account_id ORDER BY event_date)
