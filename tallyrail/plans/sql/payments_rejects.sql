SELECT partition_id, msg_offset, msg_key, verdict, reason
FROM triaged_payments
WHERE verdict <> 'routed'
