WITH cursors AS (
    SELECT *, if(mark_status IS NULL, TIMESTAMP '1970-01-01', mark - INTERVAL 1 SECOND) AS resume_from
    FROM page_sizes LEFT JOIN marks USING (account_id)
), pending AS (
    SELECT account_id, resume_from, page_size,
        if(resume_from IS NULL, NULL, count(DISTINCT id) FILTER (id <> '' AND received_at >= resume_from)) AS n_pending
    FROM cursors LEFT JOIN deliveries USING (account_id) GROUP BY account_id, resume_from, page_size
), last_poll AS (
    SELECT account_id, id FROM listings QUALIFY landed_at = max(landed_at) OVER (PARTITION BY account_id)
)
SELECT account_id, resume_from, n_pending, page_size, (n_pending + page_size - 1) // page_size AS n_pages,
    count(DISTINCT id) AS n_mailboxes
FROM pending LEFT JOIN last_poll USING (account_id) GROUP BY ALL
