SELECT account_id, handed.balance AS opening, coalesce(sent.balance, 0) AS added,
       coalesce(handed.balance, 0) + coalesce(sent.balance, 0) AS balance
FROM balance_restore AS handed
FULL JOIN payments_stream_balances AS sent USING (account_id)
