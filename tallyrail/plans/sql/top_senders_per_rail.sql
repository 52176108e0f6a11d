WITH weekly AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, rails, from_account AS account_id,
           count(*) AS payments, sum(gbp_amount)::BIGINT AS gbp_amount
    FROM accepted_payments
    WHERE from_account IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, rails,
       (row_number() OVER (PARTITION BY week_start, rails
                           ORDER BY gbp_amount DESC, account_id))::INTEGER AS place,
       account_id, payments, gbp_amount
FROM weekly
QUALIFY place <= 10
