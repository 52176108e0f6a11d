SELECT partition_id, msg_offset, msg_key, status,
       event_id, sales_type, amount AS sales_amount, data_store
FROM triaged_sales
