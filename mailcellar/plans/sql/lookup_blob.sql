SELECT account_id, blob_id, count(*) AS n_requests, size_bytes, content_md5
FROM messages
JOIN (SELECT account_id, object_id AS blob_id FROM fetch_requests WHERE kind = 'blob') USING (account_id, blob_id)
GROUP BY ALL
