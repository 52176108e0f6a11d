SELECT DISTINCT request_id, account_id, requested_at,
                if(balance IS NULL, 404, 200) AS status, balance
FROM balance_requests
LEFT JOIN account_balances USING (account_id)
