SELECT request_id, account_id, requested_at, count(seq) > 0 AS found,
       sum(gbp_amount)::BIGINT AS balance
FROM (SELECT DISTINCT * FROM balance_requests)
LEFT JOIN accepted_payments ON from_account = account_id AND event_time <= requested_at
GROUP BY ALL
