SELECT sent_at::DATE AS sent_date,
       count(*) AS received,
       count(*) FILTER (status = 'ok') AS inbound,
       count(*) FILTER (rails IN ('BANK_RAILS_FOO', 'BANK_RAILS_BAR')) AS filtered,
       count(*) FILTER (verdict = 'routed' AND currency = 'GBP') AS gbp_branch,
       count(*) FILTER (verdict = 'routed' AND currency = 'USD') AS usd_branch,
       count(*) FILTER (verdict = 'routed') AS merged,
       count(*) FILTER (verdict = 'routed' AND rails = 'BANK_RAILS_FOO') AS foo_routed,
       count(*) FILTER (verdict = 'routed' AND rails = 'BANK_RAILS_BAR') AS bar_routed
FROM triaged_payments
GROUP BY ALL
