-- Each payment message with its event, reason, verdict, output topic and value in pounds.
WITH typed AS (
    SELECT * EXCLUDE (topic, fields), fields['paymentId'] AS payment_id,
           fields['currency'] AS currency, fields['toAccount'] AS to_account,
           fields['fromAccount'] AS from_account, fields['rails'] AS rails,
           amount * 0.8::DOUBLE AS exact
    FROM decoded_messages
    WHERE flow = 'payments'
)
SELECT *,
       CASE WHEN status <> 'ok' THEN status
            WHEN rails IS NULL THEN 'null_rails'
            WHEN rails NOT IN ('BANK_RAILS_FOO', 'BANK_RAILS_BAR') THEN 'unsupported_rails'
            WHEN currency IS NULL THEN 'null_currency'
            WHEN currency NOT IN ('GBP', 'USD') THEN 'unsupported_currency'
            WHEN currency = 'USD' AND amount IS NULL THEN 'null_amount' END AS reason,
       CASE WHEN reason IS NULL THEN 'routed'
            WHEN reason LIKE 'unsupported%' THEN 'dropped' ELSE 'invalid' END AS verdict,
       if(rails = 'BANK_RAILS_FOO', 'rails-foo-topic', 'rails-bar-topic') AS topic,
       floor(exact)::BIGINT + (exact - floor(exact) >= 0.5)::BIGINT AS converted,
       if(currency = 'USD', converted, amount) AS gbp_amount
FROM typed
