WITH bookings AS (
    SELECT 'fx' AS adjustment, event_time, amount, gbp_amount AS booked, 0.8000 AS rate
    FROM accepted_payments
    WHERE currency = 'USD'
    UNION ALL
    SELECT 'card_fee', event_time, sales_amount, fee, 0.0025
    FROM accepted_sales
    WHERE sales_class = 'CARD'
)
SELECT adjustment, event_time::DATE AS event_date, count(*) AS records,
       sum(amount)::BIGINT AS gross_amount, sum(booked)::BIGINT AS booked_amount,
       sum(booked - amount::DECIMAL(20, 0) * rate)::DECIMAL(38, 4) AS drift
FROM bookings
GROUP BY ALL
