SELECT rails,
       least(from_account, to_account) AS account_a,
       greatest(from_account, to_account) AS account_b,
       count(*) AS payments,
       sum(if(from_account < to_account, gbp_amount, 0))::BIGINT AS a_to_b,
       sum(if(from_account > to_account, gbp_amount, 0))::BIGINT AS b_to_a,
       sum(if(from_account < to_account, gbp_amount, -gbp_amount))::BIGINT AS net_amount
FROM accepted_payments
WHERE from_account <> to_account
GROUP BY ALL
