WITH kept AS (
    SELECT DISTINCT ON (account_id, id) * FROM deliveries
    WHERE accepted AND received_at >= TIMESTAMP '1970-01-01' ORDER BY record_no
), mail AS (
    SELECT account_id, count(*) AS n_emails, count(size_bytes) AS n_complete, max(received_at) AS mark
    FROM kept LEFT JOIN messages USING (account_id, blob_id) GROUP BY ALL
), stored AS (
    SELECT account_id, count(*) AS n_blobs, sum(size_bytes)::BIGINT AS blob_bytes
    FROM messages SEMI JOIN kept USING (account_id, blob_id) GROUP BY ALL
)
SELECT account_id,
    (SELECT count(*) FROM folders WHERE folders.account_id = account.account_id) AS n_mailboxes,
    coalesce(n_emails, 0) AS n_emails, coalesce(n_blobs, 0) AS n_blobs, coalesce(blob_bytes, 0) AS blob_bytes,
    coalesce(n_emails - n_complete, 0) AS n_missing_blobs,
    if(search_enabled, coalesce(n_complete, 0), 0) AS n_indexed,
    (SELECT count(*) FROM deliveries WHERE deliveries.account_id = account.account_id AND NOT accepted) AS n_rejected,
    mark AS last_processed_date
FROM mail_accounts AS account LEFT JOIN mail USING (account_id) LEFT JOIN stored USING (account_id)
