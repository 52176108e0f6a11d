SELECT seq, from_account AS account_id, event_time,
       count(*) OVER period AS payments_24h,
       (sum(gbp_amount) OVER period)::BIGINT AS amount_24h
FROM accepted_payments
WHERE from_account IS NOT NULL
WINDOW period AS (PARTITION BY from_account ORDER BY epoch_us(event_time)
                  RANGE BETWEEN 86_399_999_999 PRECEDING AND CURRENT ROW)
