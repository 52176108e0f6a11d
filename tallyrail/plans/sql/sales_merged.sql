SELECT * FROM sales_supported WHERE upper(sales_type) = 'CASH'
UNION ALL
SELECT seq, event_time, event_id, sales_type, net_amount, data_store
FROM accepted_sales
WHERE sales_class = 'CARD'
