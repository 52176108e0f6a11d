WITH windowed AS (
    SELECT from_account AS account_id, gbp_amount,
           time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM accepted_payments
    WHERE from_account IS NOT NULL
)
SELECT account_id, window_start, count(*) AS payments, sum(gbp_amount)::BIGINT AS gbp_amount
FROM windowed
GROUP BY ALL
HAVING count(*) >= 5
