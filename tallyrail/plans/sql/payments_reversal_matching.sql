-- Reversals are served one after another; each takes the first original after the last one taken.
WITH RECURSIVE reversals AS (
    SELECT *, row_number() OVER (PARTITION BY from_account, to_account, currency, amount
                                 ORDER BY seq) AS turn,
           lag(seq) OVER (PARTITION BY from_account, to_account, currency, amount
                          ORDER BY seq) AS seq_before
    FROM accepted_payments
    WHERE amount < 0
), offers AS (
    SELECT reversal.seq, turn, seq_before,
           list(original.seq ORDER BY original.seq) AS originals
    FROM reversals AS reversal
    LEFT JOIN accepted_payments AS original
           ON original.seq < reversal.seq AND -original.amount = reversal.amount
          AND original.from_account = reversal.from_account
          AND original.to_account = reversal.to_account AND original.currency = reversal.currency
    GROUP BY ALL
), claims AS (
    SELECT seq, originals[1] AS original_seq, (originals[1] IS NOT NULL)::INTEGER AS taken
    FROM offers
    WHERE turn = 1
    UNION ALL
    SELECT offers.seq, originals[taken + 1], taken + (originals[taken + 1] IS NOT NULL)::INTEGER
    FROM claims
    JOIN offers ON offers.seq_before = claims.seq
)
SELECT seq, payment_id, from_account, amount, original_seq
FROM reversals
JOIN claims USING (seq)
