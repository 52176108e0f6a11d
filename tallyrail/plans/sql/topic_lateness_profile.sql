WITH delays AS (
    SELECT flow, partition_id,
           epoch_us(max(sent_at) OVER (PARTITION BY flow, partition_id ORDER BY msg_offset))
               - epoch_us(sent_at) AS lateness
    FROM all_messages
)
SELECT flow, partition_id,
       count(*) AS messages,
       count(*) FILTER (lateness > 0) AS late,
       count(*) FILTER (lateness > 3_600_000_000) AS late_over_hour,
       count(*) FILTER (lateness > 86_400_000_000) AS late_over_day,
       max(lateness) AS max_late_micros
FROM delays
GROUP BY ALL
