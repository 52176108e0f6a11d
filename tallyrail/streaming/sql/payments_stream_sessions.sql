WITH marked AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline) > 1_800_000_000
                  AS after_pause
    FROM accepted_payments
    WHERE from_account IS NOT NULL
    WINDOW timeline AS (PARTITION BY from_account ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER timeline AS run
    FROM marked
    WINDOW timeline AS (PARTITION BY from_account ORDER BY event_time)
)
SELECT from_account AS account_id, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS payments, sum(gbp_amount)::BIGINT AS gbp_amount
FROM numbered
GROUP BY from_account, run
