SELECT partition_id, msg_offset, topic, msg_key,
       payment_id, gbp_amount AS amount, 'GBP' AS currency, to_account, from_account, rails
FROM triaged_payments
WHERE verdict = 'routed'
