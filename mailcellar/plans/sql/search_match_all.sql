SELECT account_id, id, blob_id, coalesce(subject, '') AS subject, 1.0::DOUBLE AS score
FROM archived SEMI JOIN messages USING (account_id, blob_id)
