SELECT flow, partition_id,
       lag(msg_offset) OVER log + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing,
       lag(sent_at) OVER log AS sent_before,
       sent_at AS sent_after
FROM all_messages
WINDOW log AS (PARTITION BY flow, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
