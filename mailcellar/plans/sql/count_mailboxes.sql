SELECT account_id, count(id) AS n_mailboxes, count(id) FILTER (role IS NULL) AS n_own_folders,
    count(id) FILTER (landed_at < last_poll) AS n_vanished
FROM mail_accounts LEFT JOIN folders USING (account_id)
LEFT JOIN (SELECT account_id, max(landed_at) AS last_poll FROM listings GROUP BY ALL) USING (account_id)
GROUP BY ALL
