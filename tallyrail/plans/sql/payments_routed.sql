SELECT *, if(rails = 'BANK_RAILS_FOO', 'rails-foo-topic', 'rails-bar-topic') AS topic
FROM payments_merged
