SELECT tag AS message_id, count(*) AS n_emails, count(DISTINCT account_id) AS n_accounts,
    count(DISTINCT (account_id, blob_id)) AS n_blobs,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (SELECT *, message_id[1] AS tag FROM archived)
WHERE tag <> '' GROUP BY tag HAVING count(*) > 1
