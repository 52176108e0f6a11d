SELECT flow, date_trunc('hour', sent_at) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (verdict = 'invalid') AS invalid,
       count(*) FILTER (verdict = 'dropped') AS dropped,
       invalid / messages AS invalid_share,
       invalid * 10 > messages AS alert
FROM triaged_messages
GROUP BY flow, hour_start
