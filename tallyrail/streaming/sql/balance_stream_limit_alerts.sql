SELECT account_id, seq, event_time, balance
FROM payments_running_balance
JOIN payment_events USING (seq)
WHERE balance >= 1_000_000
QUALIFY seq = min(seq) OVER (PARTITION BY account_id)
