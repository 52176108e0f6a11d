SELECT from_account AS account_id, count(*) AS recovered, sum(gbp_amount)::BIGINT AS added,
       balance AS old_balance, (coalesce(balance, 0) + sum(gbp_amount))::BIGINT AS new_balance
FROM triaged_payments
LEFT JOIN payments_stream_balances AS store ON store.account_id = from_account
WHERE rails = 'BANK_RAILS_XXX' AND currency IN ('GBP', 'USD')
  AND from_account IS NOT NULL AND amount IS NOT NULL
GROUP BY from_account, balance
