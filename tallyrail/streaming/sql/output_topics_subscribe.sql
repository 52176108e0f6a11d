WITH received AS (
    SELECT topic, gbp_amount AS amount, sent_at FROM triaged_payments WHERE verdict = 'routed'
    UNION ALL SELECT topic, net_amount, sent_at FROM triaged_sales WHERE verdict = 'routed'
)
SELECT topic, count(sent_at) AS messages, coalesce(sum(amount), 0)::BIGINT AS total,
       max(sent_at) AS last_sent
FROM (VALUES ('rails-foo-topic'), ('rails-bar-topic'), ('db-store-topic'), ('es-store-topic'))
     AS topics (topic)
LEFT JOIN received USING (topic)
GROUP BY topic
