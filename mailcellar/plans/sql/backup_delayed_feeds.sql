WITH turns AS (
    SELECT account_id, landed_at,
        CASE WHEN landed_at >= TIMESTAMP '2024-02-01' AND landed_at < TIMESTAMP '2024-03-01' THEN 3
             ELSE if(landed_at < TIMESTAMP '2024-05-01', 1, 2) + abs(account_id % 2) END::INT AS turn
    FROM (SELECT account_id, landed_at FROM deliveries UNION SELECT account_id, blob_landed_at FROM messages)
), offered AS (
    FROM deliveries JOIN turns USING (account_id, landed_at) WHERE accepted
), after_first AS (
    SELECT DISTINCT ON (account_id, id) *, 1 AS archived_run FROM offered
    WHERE turn = 1 AND received_at >= TIMESTAMP '1970-01-01' ORDER BY record_no
), after_second AS (
    FROM after_first UNION ALL (
        SELECT DISTINCT ON (account_id, id) offered.*, 2 FROM offered
        LEFT JOIN (SELECT account_id, max(received_at) AS mark FROM after_first GROUP BY ALL) USING (account_id)
        ANTI JOIN after_first USING (account_id, id)
        WHERE turn <= 2 AND received_at >= coalesce(mark - INTERVAL 1 SECOND, TIMESTAMP '1970-01-01')
        ORDER BY record_no)
), after_third AS (
    FROM after_second UNION ALL (
        SELECT DISTINCT ON (account_id, id) offered.*, 3 FROM offered
        LEFT JOIN (SELECT account_id, max(received_at) AS mark FROM after_second GROUP BY ALL) USING (account_id)
        ANTI JOIN after_second USING (account_id, id)
        WHERE received_at >= coalesce(mark - INTERVAL 1 SECOND, TIMESTAMP '1970-01-01') ORDER BY record_no)
), blob_turns AS (
    SELECT messages.account_id, blob_id, turn AS blob_turn
    FROM messages JOIN turns ON messages.account_id = turns.account_id AND blob_landed_at = landed_at
)
SELECT account_id, id, 'archived' AS status, record_no, blob_id, received_at, archived_run,
    if(blob_turn IS NULL, NULL, greatest(archived_run, blob_turn)) AS blob_run,
    blob_turn IS NOT NULL AND search_enabled IS TRUE AS indexed
FROM after_third LEFT JOIN blob_turns USING (account_id, blob_id) LEFT JOIN mail_accounts USING (account_id)
UNION ALL
SELECT account_id, id, 'passed_over', record_no, blob_id, received_at, NULL, NULL, false
FROM archived ANTI JOIN after_third USING (account_id, id)
