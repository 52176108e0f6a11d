-- The least account of a ring reaches every member, and is reached by it, over greater accounts.
WITH RECURSIVE links AS (
    SELECT src, dst, true AS forward FROM account_transfers
    UNION
    SELECT dst, src, false FROM account_transfers
), reached AS (
    SELECT src AS root, dst AS account_id, forward FROM links WHERE dst > src
    UNION
    SELECT root, dst, links.forward
    FROM reached
    JOIN links ON src = account_id AND links.forward = reached.forward
    WHERE dst >= root
), members AS (
    SELECT account_id, min(root) AS ring_id
    FROM (SELECT root, account_id FROM reached GROUP BY ALL HAVING count(*) = 2)
    GROUP BY ALL
), amounts AS (
    SELECT sender.ring_id, sum(gbp_amount)::BIGINT AS ring_amount
    FROM account_transfers
    JOIN members AS sender ON sender.account_id = src
    JOIN members AS receiver ON receiver.account_id = dst AND receiver.ring_id = sender.ring_id
    GROUP BY ALL
)
SELECT account_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, ring_amount
FROM members
JOIN amounts USING (ring_id)
