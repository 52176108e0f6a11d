SELECT sales_type, sales_class, count(*) AS sale_count, sum(net_amount)::BIGINT AS total,
       (sum(sum(net_amount)) OVER (PARTITION BY sales_class))::BIGINT AS class_total
FROM accepted_sales
GROUP BY sales_type, sales_class
