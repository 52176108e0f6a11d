-- The verdicts on both topics.
SELECT flow, sent_at, msg_key, headers, payment_id AS event_id, verdict FROM triaged_payments
UNION ALL
SELECT flow, sent_at, msg_key, headers, event_id, verdict FROM triaged_sales
