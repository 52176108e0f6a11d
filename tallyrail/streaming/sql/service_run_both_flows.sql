WITH written AS (
    SELECT topic AS output_name, amount FROM payments_batch_replay
    UNION ALL SELECT topic, sales_amount FROM sales_batch_replay
    UNION ALL SELECT 'balance', balance FROM payments_stream_balances
    UNION ALL SELECT 'totalAmount', total FROM sales_stream_totals
    UNION ALL SELECT flow || '-quarantine', NULL FROM triaged_messages WHERE verdict = 'invalid'
)
SELECT output_name, count(written.output_name) AS entries,
       coalesce(sum(amount), empty_total)::BIGINT AS total
FROM (VALUES ('rails-foo-topic', 0), ('rails-bar-topic', 0), ('db-store-topic', 0),
             ('es-store-topic', 0), ('balance', 0), ('totalAmount', 0),
             ('payments-quarantine', NULL), ('sales-quarantine', NULL))
     AS outputs (output_name, empty_total)
LEFT JOIN written USING (output_name)
GROUP BY output_name, empty_total
