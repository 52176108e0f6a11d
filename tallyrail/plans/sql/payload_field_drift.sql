SELECT flow, field_name, json_kind,
       if(flow = 'payments',
          field_name IN ('paymentId', 'amount', 'currency', 'toAccount', 'fromAccount', 'rails'),
          field_name IN ('eventId', 'salesType', 'salesAmount', 'dataStore')) AS in_schema,
       count(*) AS messages, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM payload_members
GROUP BY ALL
