SELECT event_id, sales_type, net_amount, sent_at, count(*) OVER (PARTITION BY event_id) AS versions
FROM triaged_sales
WHERE verdict = 'routed' AND data_store = 'DB' AND event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1
