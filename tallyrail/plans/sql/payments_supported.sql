SELECT * FROM payment_events WHERE rails IN ('BANK_RAILS_FOO', 'BANK_RAILS_BAR')
