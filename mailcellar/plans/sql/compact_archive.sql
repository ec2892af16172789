SELECT account_id, id, record_no, blob_id, received_at, subject, content_md5
FROM archived LEFT JOIN messages USING (account_id, blob_id)
