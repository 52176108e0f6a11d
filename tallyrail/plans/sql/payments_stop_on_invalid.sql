WITH stops AS (
    SELECT partition_id, min(msg_offset) AS stop_offset, arg_min(reason, msg_offset) AS reason
    FROM triaged_payments
    WHERE verdict = 'invalid'
    GROUP BY ALL
), placed AS (
    SELECT partition_id, stop_offset, stops.reason, gbp_amount,
           coalesce(msg_offset < stop_offset, true) AS is_consumed,
           is_consumed AND verdict = 'routed' AS is_routed
    FROM triaged_payments
    LEFT JOIN stops USING (partition_id)
)
SELECT partition_id, stop_offset, reason,
       count(*) FILTER (is_consumed) AS consumed,
       count(*) FILTER (is_routed) AS routed,
       coalesce(sum(gbp_amount) FILTER (is_routed), 0)::BIGINT AS total
FROM placed
GROUP BY ALL
