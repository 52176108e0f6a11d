WITH dated AS (SELECT *, event_time::DATE AS event_date FROM accepted_sales)
SELECT event_date,
       coalesce(dated.sales_class, 'ALL') AS sales_class,
       coalesce(dated.data_store, 'ALL') AS data_store,
       count(*) AS sale_count,
       count(*) FILTER (sales_amount < 0) AS refunds,
       sum(sales_amount)::BIGINT AS gross_amount,
       sum(fee)::BIGINT AS fees,
       sum(net_amount)::BIGINT AS net_amount,
       list(sales_amount ORDER BY sales_amount)[(count(*) + 1) // 2] AS median_amount
FROM dated
GROUP BY event_date, CUBE (dated.sales_class, dated.data_store)
