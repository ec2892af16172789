WITH available AS (
    SELECT account_id, blob_id, true AS found FROM messages UNION SELECT account_id, blob_id, true FROM imported_blobs
)
SELECT account_id, id, if(received_at IS NULL, 'no_time', 'behind_cursor') AS reason, blob_id, received_at,
    found IS TRUE AS has_blob
FROM archived LEFT JOIN marks USING (account_id) LEFT JOIN available USING (account_id, blob_id)
ANTI JOIN imported_emails USING (account_id, id)
WHERE mark_status IS DISTINCT FROM 'unreadable'
    AND (received_at IS NULL OR received_at < coalesce(mark - INTERVAL 1 SECOND, TIMESTAMP '1970-01-01'))
