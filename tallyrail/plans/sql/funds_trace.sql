WITH RECURSIVE busiest AS (
    SELECT src AS origin FROM account_transfers GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
), arrivals AS (
    SELECT origin, dst AS account_id, event_time AS arrived
    FROM account_transfers
    JOIN busiest ON src = origin
    UNION
    SELECT origin, dst, event_time
    FROM arrivals
    JOIN account_transfers ON src = account_id AND event_time > arrived AND dst <> origin
)
SELECT account_id, origin, min(arrived) AS reached_at FROM arrivals GROUP BY ALL
