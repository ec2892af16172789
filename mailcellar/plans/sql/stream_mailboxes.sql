SELECT account_id, id, record_no, name, parent_id, role, total_emails, unread_emails, first_seen_at, last_seen_at
FROM folders JOIN (
    SELECT account_id, id, min(landed_at) AS first_seen_at, max(landed_at) AS last_seen_at FROM listings GROUP BY ALL
) USING (account_id, id)
