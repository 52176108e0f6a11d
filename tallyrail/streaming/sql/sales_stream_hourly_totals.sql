SELECT date_trunc('hour', sent_at) AS hour_start, sales_type,
       count(*) AS sale_count, sum(net_amount)::BIGINT AS total
FROM triaged_sales
WHERE verdict = 'routed' AND amount IS NOT NULL
GROUP BY ALL
