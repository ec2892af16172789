SELECT account_id, id, blob_id, content_md5 IS NOT NULL AS has_blob, size_bytes, content_md5
FROM archived LEFT JOIN messages USING (account_id, blob_id)
