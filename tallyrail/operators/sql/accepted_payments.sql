-- The recorded payments that reports count, with their value in pounds.
SELECT * EXCLUDE (exact),
       CASE WHEN currency = 'USD'
            THEN floor(exact)::BIGINT + (exact - floor(exact) >= 0.5)::BIGINT
            ELSE amount END AS gbp_amount
FROM (SELECT *, amount * 0.8::DOUBLE AS exact FROM payment_events)
WHERE amount IS NOT NULL
  AND rails IN ('BANK_RAILS_FOO', 'BANK_RAILS_BAR')
  AND currency IN ('GBP', 'USD')
