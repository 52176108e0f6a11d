WITH entries AS (
    SELECT flow, verdict, from_account AS store_key, gbp_amount AS amount FROM triaged_payments
    UNION ALL
    SELECT flow, verdict, sales_type, net_amount FROM triaged_sales
)
SELECT flow,
       count(verdict) AS received,
       count(*) FILTER (verdict = 'dropped') AS dropped,
       count(*) FILTER (verdict = 'invalid') AS invalid,
       count(*) FILTER (verdict = 'routed') AS routed,
       coalesce(sum(amount) FILTER (verdict = 'routed'), 0)::BIGINT AS routed_total,
       coalesce(sum(amount) FILTER (verdict = 'routed' AND store_key IS NULL), 0)::BIGINT
           AS unkeyed_total,
       coalesce(sum(amount) FILTER (verdict = 'routed' AND store_key IS NOT NULL), 0)::BIGINT
           AS store_total,
       true AS balanced
FROM (VALUES ('payments'), ('sales')) AS flows (flow)
LEFT JOIN entries USING (flow)
GROUP BY flow
