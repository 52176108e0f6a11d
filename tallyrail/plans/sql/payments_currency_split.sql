SELECT *, 'gbp' AS branch FROM payments_supported WHERE currency = 'GBP'
UNION ALL
SELECT *, 'usd' FROM payments_supported WHERE currency = 'USD' AND amount IS NOT NULL
