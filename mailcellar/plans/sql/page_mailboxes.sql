SELECT account_id, id, position, position // coalesce(page_size, 50) AS page_no, name, role,
    count(*) OVER (PARTITION BY account_id) AS n_mailboxes
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY id) - 1 AS position FROM folders)
LEFT JOIN page_sizes USING (account_id)
