SELECT flow, sent_at::DATE AS sent_date,
       count(*) AS messages,
       count(*) FILTER (payload IS NULL) AS null_payloads,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM all_messages
GROUP BY ALL
