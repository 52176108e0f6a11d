SELECT topic, count(seq) AS messages, coalesce(sum(sales_amount), 0)::BIGINT AS total
FROM (VALUES ('db-store-topic'), ('es-store-topic')) AS topics (topic)
LEFT JOIN sales_routed USING (topic)
GROUP BY ALL
