WITH damaged AS (
    SELECT account_id, kind, parse_filename(object_path, 'forward_slash')[:-6] AS id
    FROM objects WHERE outcome IN ('unreadable', 'no_key')
), wanted_emails AS (
    SELECT account_id, id FROM damaged WHERE kind = 'email' EXCEPT SELECT account_id, id FROM imported_emails
), naming AS (
    SELECT account_id, blob_id, mailbox_ids FROM imported_emails
    UNION ALL SELECT account_id, blob_id, mailbox_ids FROM archived SEMI JOIN wanted_emails USING (account_id, id)
), wanted_mailboxes AS (
    (SELECT account_id, id FROM damaged WHERE kind = 'mailbox' UNION SELECT account_id, unnest(mailbox_ids) FROM naming)
    EXCEPT SELECT account_id, id FROM objects WHERE kind = 'mailbox' AND outcome = 'imported'
), wanted_blobs AS (
    (SELECT account_id, blob_id FROM naming EXCEPT SELECT account_id, blob_id FROM imported_blobs)
    UNION SELECT account_id, blob_id FROM imported_blobs JOIN messages USING (account_id, blob_id)
    WHERE md5(content) <> content_md5
), wanted AS (
    SELECT account_id, 'email' AS kind, id AS object_id, record_no IS NOT NULL AS at_source,
        'emails/' || id[:3] || '/' || id || '.json' AS home
    FROM wanted_emails LEFT JOIN archived USING (account_id, id)
    UNION ALL SELECT account_id, 'mailbox', id, record_no IS NOT NULL, 'mailboxes/' || id || '.json'
    FROM wanted_mailboxes LEFT JOIN folders USING (account_id, id)
    UNION ALL SELECT account_id, 'blob', blob_id, size_bytes IS NOT NULL, 'blobs/' || blob_id[:2] || '/' || blob_id
    FROM wanted_blobs LEFT JOIN messages USING (account_id, blob_id)
)
SELECT account_id, kind, object_id,
    CASE WHEN (at_source OR kind = 'blob') AND object_id NOT SIMILAR TO '[A-Za-z0-9_-]{1,250}' THEN 'refused'
         WHEN at_source THEN 'written' ELSE 'lost' END AS status,
    if(status = 'written', home, NULL) AS file_path
FROM wanted
