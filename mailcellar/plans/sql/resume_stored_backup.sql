WITH taken AS (
    SELECT DISTINCT ON (account_id, id) account_id, id, 'new' AS origin, blob_id, received_at, subject
    FROM deliveries LEFT JOIN marks USING (account_id) ANTI JOIN imported_emails USING (account_id, id)
    WHERE accepted AND received_at >= if(mark_status IS NULL, TIMESTAMP '1970-01-01', mark - INTERVAL 1 SECOND)
    ORDER BY record_no
), available AS (
    SELECT account_id, blob_id, true AS found FROM messages UNION SELECT account_id, blob_id, true FROM imported_blobs
)
SELECT account_id, id, origin, blob_id, received_at, subject, found IS TRUE AS has_blob
FROM (FROM taken UNION ALL SELECT account_id, id, 'stored', blob_id, stamp, subject FROM imported_emails)
LEFT JOIN available USING (account_id, blob_id)
