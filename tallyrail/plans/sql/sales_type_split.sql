SELECT *, 'cash' AS branch FROM sales_supported WHERE upper(sales_type) = 'CASH'
UNION ALL
SELECT *, 'card' FROM sales_supported WHERE upper(sales_type) = 'CARD' AND sales_amount IS NOT NULL
