SELECT partition_id, msg_offset, msg_key, status,
       payment_id, amount, currency, to_account, from_account, rails
FROM triaged_payments
