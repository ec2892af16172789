WITH latest AS (
    SELECT DISTINCT ON (account_id) account_id, id AS last_id, stamp AS last_received_at, subject AS last_subject
    FROM imported_emails WHERE stamp IS NOT NULL ORDER BY stamp DESC, id DESC
)
SELECT account_id, name,
    count(*) FILTER (kind = 'email') AS n_emails, count(*) FILTER (kind = 'blob') AS n_blobs,
    count(*) FILTER (kind = 'mailbox') AS n_mailboxes,
    sum(if(kind = 'blob', octet_length(content), 0))::BIGINT AS blob_bytes,
    last_id, last_received_at, last_subject, mark AS last_processed_date
FROM mail_accounts LEFT JOIN (FROM objects WHERE outcome = 'imported') USING (account_id)
LEFT JOIN latest USING (account_id) LEFT JOIN marks USING (account_id)
GROUP BY ALL
