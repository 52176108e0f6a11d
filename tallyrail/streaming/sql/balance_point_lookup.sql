WITH ranked AS (
    SELECT account_id, count(*) OVER () AS accounts,
           row_number() OVER (ORDER BY count(DISTINCT request_id) DESC, account_id) AS place
    FROM balance_requests
    WHERE account_id IS NOT NULL
    GROUP BY account_id
), asked AS (
    SELECT account_id FROM ranked WHERE place <= 5 OR place > accounts - 5
    UNION SELECT 'no-such-account'
)
SELECT account_id, if(balance IS NULL, 404, 200) AS status, balance
FROM asked
LEFT JOIN payments_stream_balances USING (account_id)
