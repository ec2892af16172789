SELECT account_id, object_path, outcome AS problem FROM objects WHERE outcome IN ('unreadable', 'no_key', 'duplicate')
UNION
SELECT account_id, object_path, 'misplaced' FROM objects
WHERE outcome = 'imported' AND object_path <> CASE kind
    WHEN 'email' THEN format('/emails/{}/{}.json', left(id, 3), id)
    WHEN 'blob' THEN format('/blobs/{}/{}', left(id, 2), id)
    WHEN 'mailbox' THEN format('/mailboxes/{}.json', id) END
UNION
SELECT account_id, object_path, 'missing_blob' FROM imported_emails ANTI JOIN imported_blobs USING (account_id, blob_id)
UNION
SELECT account_id, object_path, 'orphan_blob' FROM imported_blobs ANTI JOIN imported_emails USING (account_id, blob_id)
UNION
SELECT account_id, object_path, 'unknown_mailbox'
FROM (SELECT account_id, object_path, unnest(mailbox_ids) AS id FROM imported_emails)
ANTI JOIN (SELECT account_id, id FROM objects WHERE kind = 'mailbox' AND outcome = 'imported') USING (account_id, id)
UNION
SELECT account_id, object_path, 'blob_differs' FROM imported_blobs JOIN messages USING (account_id, blob_id)
WHERE md5(content) <> content_md5
