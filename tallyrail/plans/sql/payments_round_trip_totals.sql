SELECT topic, count(seq) AS messages, coalesce(sum(amount), 0)::BIGINT AS total
FROM (VALUES ('rails-foo-topic'), ('rails-bar-topic')) AS topics (topic)
LEFT JOIN payments_routed USING (topic)
GROUP BY ALL
