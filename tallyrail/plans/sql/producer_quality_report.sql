WITH signed AS (
    SELECT *, [h FOR h IN headers IF h.header_key = 'producer'][-1].header_value AS signature
    FROM triaged_messages
)
SELECT flow,
       coalesce(replace(decode(signature, 'replace'), '?', chr(65533)), 'unknown') AS producer,
       count(*) AS messages,
       count(*) FILTER (verdict = 'invalid') AS invalid,
       count(*) FILTER (verdict = 'dropped') AS dropped,
       count(*) FILTER (msg_key IS NULL) AS null_keys,
       count(*) FILTER (msg_key <> event_id) AS wrong_keys
FROM signed
GROUP BY ALL
