SELECT partition_id, msg_offset, topic, msg_key,
       event_id, sales_type, net_amount AS sales_amount, data_store
FROM triaged_sales
WHERE verdict = 'routed'
