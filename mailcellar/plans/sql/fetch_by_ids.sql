SELECT * FROM (
    SELECT account_id, 'email' AS kind, id AS object_id, record_no, subject AS title, blob_id, received_at FROM archived
    UNION ALL
    SELECT account_id, 'mailbox', id, record_no, name, NULL, NULL FROM folders
) SEMI JOIN fetch_requests USING (account_id, kind, object_id)
