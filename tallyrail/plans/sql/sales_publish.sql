SELECT seq, 'sales-topic' AS topic, event_time AS sent_at, event_id AS msg_key,
       json_object('eventId', event_id, 'salesType', sales_type, 'salesAmount', sales_amount,
                   'dataStore', data_store)::VARCHAR AS payload
FROM sale_events
