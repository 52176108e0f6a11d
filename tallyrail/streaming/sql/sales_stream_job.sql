SELECT partition_id, msg_offset, topic, sent_at, msg_key,
       json_object('eventId', event_id, 'salesType', sales_type, 'salesAmount', net_amount,
                   'dataStore', data_store)::VARCHAR AS payload
FROM triaged_sales
WHERE verdict = 'routed'
