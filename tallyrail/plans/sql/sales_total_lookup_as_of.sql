SELECT request_id, request.sales_type, requested_at, count(seq) > 0 AS found,
       sum(net_amount)::BIGINT AS total
FROM (SELECT DISTINCT * FROM total_requests) AS request
LEFT JOIN accepted_sales AS sale
       ON sale.sales_type = request.sales_type AND event_time <= requested_at
GROUP BY ALL
