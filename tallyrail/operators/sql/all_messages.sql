-- Both input topics.
SELECT 'payments' AS flow, * FROM payment_messages
UNION ALL BY NAME
SELECT 'sales' AS flow, * FROM sale_messages
