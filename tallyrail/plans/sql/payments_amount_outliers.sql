WITH counted AS (
    SELECT seq, payment_id, from_account AS account_id, gbp_amount
    FROM accepted_payments
    WHERE gbp_amount > 0
), medians AS (
    SELECT account_id, list(gbp_amount ORDER BY gbp_amount)[(count(*) + 1) // 2] AS median_amount
    FROM counted
    GROUP BY account_id
    HAVING count(*) >= 10
)
SELECT * FROM counted JOIN medians USING (account_id) WHERE gbp_amount > 10::HUGEINT * median_amount
