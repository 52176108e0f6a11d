SELECT partition_id, msg_offset, sent_at::DATE AS export_date, sent_at,
       event_id, sales_type, net_amount
FROM triaged_sales
WHERE verdict = 'routed' AND data_store = 'ES'
