WITH mended AS (
    SELECT *, upper(trim(rails, ' ')) AS new_rails, upper(trim(currency, ' ')) AS new_currency
    FROM triaged_payments
    WHERE verdict <> 'routed'
)
SELECT partition_id, msg_offset, msg_key, rails AS old_rails, currency AS old_currency,
       if(new_rails = 'BANK_RAILS_FOO', 'rails-foo-topic', 'rails-bar-topic') AS topic,
       if(new_currency = 'USD', converted, amount) AS gbp_amount
FROM mended
WHERE new_rails IN ('BANK_RAILS_FOO', 'BANK_RAILS_BAR')
  AND (new_currency = 'GBP' OR new_currency = 'USD' AND amount IS NOT NULL)
