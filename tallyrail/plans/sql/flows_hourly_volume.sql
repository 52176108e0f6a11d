WITH dates AS (
    SELECT event_time::DATE AS day FROM payment_events
    UNION
    SELECT event_time::DATE FROM sale_events
), hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start FROM dates
), paid AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n, sum(gbp_amount) AS total
    FROM accepted_payments
    GROUP BY ALL
), sold AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n, sum(net_amount) AS total
    FROM accepted_sales
    GROUP BY ALL
)
SELECT hour_start,
       coalesce(paid.n, 0) AS payments, coalesce(paid.total, 0)::BIGINT AS gbp_amount,
       coalesce(sold.n, 0) AS sale_count, coalesce(sold.total, 0)::BIGINT AS net_amount
FROM hours
LEFT JOIN paid USING (hour_start)
LEFT JOIN sold USING (hour_start)
