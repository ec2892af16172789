SELECT account_id, id,
    CASE WHEN present.record_no IS NULL THEN 'deleted_at_source'
         WHEN present.mailbox_ids = stored.mailbox_ids THEN 'unmoved' ELSE 'moved' END AS state,
    stored.blob_id, stored.subject,
    array_to_string(stored.mailbox_ids, ',') AS mailbox_ids, array_to_string(stored.keywords, ',') AS keywords
FROM imported_emails AS stored LEFT JOIN present USING (account_id, id)
UNION ALL
SELECT account_id, id, 'new', blob_id, subject, array_to_string(mailbox_ids, ','), array_to_string(keywords, ',')
FROM present ANTI JOIN imported_emails USING (account_id, id)
