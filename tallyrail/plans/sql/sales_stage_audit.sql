SELECT sent_at::DATE AS sent_date,
       count(*) AS received,
       count(*) FILTER (status = 'ok') AS inbound,
       count(*) FILTER (data_store IN ('DB', 'ES')) AS filtered,
       count(*) FILTER (verdict = 'routed' AND upper(sales_type) = 'CASH') AS cash_branch,
       count(*) FILTER (verdict = 'routed' AND upper(sales_type) = 'CARD') AS card_branch,
       count(*) FILTER (verdict = 'routed') AS merged,
       count(*) FILTER (verdict = 'routed' AND data_store = 'DB') AS db_routed,
       count(*) FILTER (verdict = 'routed' AND data_store = 'ES') AS es_routed
FROM triaged_sales
GROUP BY ALL
