-- The top-level members of each well-formed payload, a repeated name by its last value.
SELECT flow, partition_id, msg_offset, sent_at, member.key AS field_name,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
                        WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_kind,
       member.value ->> '$' AS spelling
FROM payload_objects, json_each(document) AS member
QUALIFY member.id = max(member.id) OVER (PARTITION BY flow, partition_id, msg_offset, member.key)
