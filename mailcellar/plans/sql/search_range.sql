WITH runs AS (
    SELECT account_id, id, unnest(regexp_extract_all(subject, '[\p{L}\p{N}]+')) AS run
    FROM archived SEMI JOIN messages USING (account_id, blob_id)
), terms AS (
    SELECT account_id, id, 1.0::DOUBLE AS score, lower(run) AS term FROM runs WHERE strlen(run) < 40
)
SELECT 1 AS range_no, account_id, id, score FROM terms WHERE term >= 'flight' AND term < 'hotel'
UNION SELECT 2, account_id, id, score FROM terms WHERE term > 'flight' AND term <= 'hotel'
UNION SELECT 3, account_id, id, score FROM terms WHERE term >= 'z'
