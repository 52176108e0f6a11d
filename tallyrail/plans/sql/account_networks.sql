-- Only an account that is less than all its neighbours can be the least of a network.
WITH RECURSIVE links AS (
    SELECT src, dst FROM account_transfers
    UNION
    SELECT dst, src FROM account_transfers
), reached AS (
    SELECT src AS root, src AS account_id FROM links GROUP BY src HAVING src < min(dst)
    UNION
    SELECT root, dst FROM reached JOIN links ON src = account_id WHERE dst > root
)
SELECT account_id, min(root) AS network_id, count(*) OVER (PARTITION BY min(root)) AS network_size
FROM reached
GROUP BY account_id
