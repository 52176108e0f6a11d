SELECT payment_id, count(*) AS copies,
       count(DISTINCT (amount, currency, to_account, from_account, rails)) AS variants,
       min(seq) AS first_seq, max(seq) AS last_seq,
       (sum(gbp_amount) - arg_min(gbp_amount, seq))::BIGINT AS excess_amount
FROM accepted_payments
WHERE payment_id <> ''
GROUP BY ALL
HAVING count(*) > 1
