WITH dated AS (SELECT *, event_time::DATE::VARCHAR AS day FROM accepted_payments)
SELECT coalesce(day, 'ALL') AS settlement_day,
       coalesce(dated.rails, 'ALL') AS rails,
       coalesce(dated.currency, 'ALL') AS currency,
       count(*) AS payments, sum(gbp_amount)::BIGINT AS gbp_amount,
       count(DISTINCT from_account) AS senders
FROM dated
GROUP BY ROLLUP (day, dated.rails, dated.currency)
HAVING count(*) > 0
