SELECT seq, sales_type, net_amount,
       (sum(net_amount) OVER (PARTITION BY sales_type ORDER BY seq))::BIGINT AS total
FROM accepted_sales
