SELECT partition_id, msg_offset, topic, sent_at, msg_key,
       json_object('paymentId', payment_id, 'amount', gbp_amount, 'currency', 'GBP',
                   'toAccount', to_account, 'fromAccount', from_account,
                   'rails', rails)::VARCHAR AS payload
FROM triaged_payments
WHERE verdict = 'routed'
