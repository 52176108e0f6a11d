-- Each message with its text, and with its first JSON value if that is a well-formed object.
-- DuckDB takes NaN and trailing commas, and refuses bad bytes and text after the object.
WITH texts AS (
    SELECT *, coalesce(try(decode(payload)), array_to_string(
               [coalesce(try(decode(unhex(letter))), chr(65533))
                FOR letter IN regexp_extract_all(
                    hex(payload), '[CD].[89AB].|E.([89AB].){1,2}|F[0-4]([89AB].){1,3}|..')],
               '')) AS body
    FROM all_messages
), candidates AS (
    SELECT *, string_split(body, '}') AS pieces,
           [array_to_string(pieces[1:n], '}') || '}' FOR n IN range(1, len(pieces))] AS prefixes,
           [prefix FOR prefix IN prefixes IF json_valid(prefix)][1] AS candidate
    FROM texts
)
SELECT * EXCLUDE (pieces, prefixes, candidate),
       CASE WHEN NOT regexp_matches(regexp_replace(candidate, '"([^"\\]|\\.)*"', '""', 'g'),
                                    '(?i),\s*[}\]]|nan|inf')
            THEN candidate END AS document
FROM candidates
