SELECT seq, event_id, sales_type, data_store, sales_amount AS gross_amount, fee, net_amount
FROM accepted_sales
WHERE sales_class = 'CARD'
