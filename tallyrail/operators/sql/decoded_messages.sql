-- Each message with its status, and its known fields and amount if that is ok.
WITH known AS (
    SELECT *, field_name IN ('amount', 'salesAmount') AS is_amount,
           CASE WHEN regexp_full_match(spelling, '[-+]?[0-9]+') THEN try_cast(spelling AS BIGINT)
                WHEN json_kind = 'number' THEN try_cast(trunc(spelling::DOUBLE) AS BIGINT)
           END AS whole
    FROM payload_members
    WHERE flow = 'payments'
          AND field_name IN ('paymentId', 'amount', 'currency', 'toAccount', 'fromAccount', 'rails')
       OR flow = 'sales' AND field_name IN ('eventId', 'salesType', 'salesAmount', 'dataStore')
), gathered AS (
    SELECT flow, partition_id, msg_offset,
           map_from_entries(list((field_name, spelling))) AS fields,
           max(whole) FILTER (is_amount) AS amount,
           bool_or(json_kind IN ('object', 'array')
                   OR is_amount AND spelling <> '' AND whole IS NULL) AS unusable
    FROM known
    GROUP BY ALL
)
SELECT payload_objects.* EXCLUDE (body, document),
       CASE WHEN payload IS NULL OR regexp_matches(body, '^[ \t\r\n]*null\b') THEN 'no_event'
            WHEN document IS NULL OR unusable THEN 'malformed'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN gathered.fields END AS fields,
       CASE WHEN status = 'ok' THEN gathered.amount END AS amount
FROM payload_objects
LEFT JOIN gathered USING (flow, partition_id, msg_offset)
