WITH filings AS (
    SELECT account_id, unnest(mailbox_ids) AS id, 'archived' AS version, keywords FROM archived
    UNION ALL
    SELECT account_id, unnest(mailbox_ids), 'current', keywords FROM present
)
SELECT account_id, id, name, total_emails, unread_emails,
    count(*) FILTER (version = 'archived') AS n_archived,
    count(*) FILTER (version = 'current') AS n_current,
    count(*) FILTER (version = 'current' AND NOT list_contains(keywords, '$seen')) AS n_unread,
    total_emails - count(*) FILTER (version = 'current') AS shortfall
FROM folders LEFT JOIN filings USING (account_id, id)
GROUP BY account_id, id, name, total_emails, unread_emails
