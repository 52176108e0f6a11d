SELECT DISTINCT request_id, account_id, balance IS NOT NULL AS found, balance
FROM balance_requests
LEFT JOIN payments_stream_balances USING (account_id)
