SELECT seq, 'payment-topic' AS topic, event_time AS sent_at, payment_id AS msg_key,
       json_object('paymentId', payment_id, 'amount', amount, 'currency', currency,
                   'toAccount', to_account, 'fromAccount', from_account,
                   'rails', rails)::VARCHAR AS payload
FROM payment_events
