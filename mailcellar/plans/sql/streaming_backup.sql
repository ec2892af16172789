SELECT account_id, id, record_no, blob_id, received_at, subject, array_to_string(mailbox_ids, ',') AS mailbox_ids,
    size_bytes AS blob_bytes, size_bytes IS NOT NULL AND search_enabled IS TRUE AS indexed
FROM archived LEFT JOIN messages USING (account_id, blob_id) LEFT JOIN mail_accounts USING (account_id)
