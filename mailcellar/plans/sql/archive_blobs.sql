SELECT account_id, blob_id, size_bytes, content_md5, count(*) AS n_emails,
    if(blob_landed_at < TIMESTAMP '2024-04-01', 1, 2) AS load_no
FROM messages JOIN archived USING (account_id, blob_id) GROUP BY ALL
