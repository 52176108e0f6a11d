-- The accepted payments that move a positive amount between two different accounts.
SELECT from_account AS src, to_account AS dst, gbp_amount, event_time
FROM accepted_payments
WHERE amount > 0 AND from_account <> to_account
