WITH mail AS (
    SELECT account_id, count(*) AS n_emails, sum(size_bytes) AS mail_bytes
    FROM archived LEFT JOIN messages USING (account_id, blob_id) GROUP BY ALL
), stored AS (
    SELECT account_id, size_bytes, count(DISTINCT account_id) OVER (PARTITION BY content_md5) > 1 AS is_shared
    FROM messages SEMI JOIN archived USING (account_id, blob_id)
)
SELECT account_id, storage_scheme, coalesce(n_emails, 0) AS n_emails, count(size_bytes) AS n_blobs,
    coalesce(mail_bytes, 0)::BIGINT AS mail_bytes, coalesce(sum(size_bytes), 0)::BIGINT AS stored_bytes,
    coalesce(sum(size_bytes) FILTER (is_shared), 0)::BIGINT AS shared_bytes
FROM mail_accounts LEFT JOIN mail USING (account_id) LEFT JOIN stored USING (account_id)
GROUP BY ALL
