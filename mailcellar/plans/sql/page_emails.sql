SELECT account_id, id, position, position // coalesce(page_size, 50) AS page_no, blob_id, received_at, subject
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY received_at NULLS FIRST, id) - 1 AS position
    FROM archived
) LEFT JOIN page_sizes USING (account_id)
