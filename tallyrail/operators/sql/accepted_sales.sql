-- The recorded sales that reports count, with their fee and net amount.
SELECT * EXCLUDE (exact),
       upper(sales_type) AS sales_class,
       CASE WHEN sales_class = 'CARD'
            THEN floor(exact)::BIGINT + (exact - floor(exact) >= 0.5)::BIGINT
            ELSE 0 END AS fee,
       sales_amount - fee AS net_amount
FROM (SELECT *, sales_amount * 0.0025::DOUBLE AS exact FROM sale_events)
WHERE sales_amount IS NOT NULL
  AND data_store IN ('DB', 'ES')
  AND upper(sales_type) IN ('CASH', 'CARD')
