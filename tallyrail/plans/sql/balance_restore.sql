SELECT DISTINCT account_id, carried_amount AS balance, change_id, saved_at
FROM opening_balances
QUALIFY change_id = max(change_id) OVER (PARTITION BY account_id) AND carried_amount IS NOT NULL
