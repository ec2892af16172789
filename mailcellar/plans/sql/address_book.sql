WITH entries AS (
    SELECT account_id, id, received_at, 'from' AS header, unnest(from_addrs) AS one FROM archived
    UNION ALL SELECT account_id, id, received_at, 'to', unnest(to_addrs) FROM archived
    UNION ALL SELECT account_id, id, received_at, 'cc', unnest(cc_addrs) FROM archived
), usable AS (
    SELECT *, lower(trim(one.email, ' ')) AS address FROM entries WHERE trim(one.email, ' ') <> ''
), names AS (
    SELECT account_id, address, one.name AS display_name FROM usable WHERE one.name <> ''
    GROUP BY account_id, address, one.name
    QUALIFY row_number() OVER (PARTITION BY account_id, address ORDER BY count(DISTINCT id) DESC, one.name) = 1
)
SELECT account_id, address, display_name,
    count(DISTINCT id) FILTER (header = 'from') AS n_from, count(DISTINCT id) FILTER (header = 'to') AS n_to,
    count(DISTINCT id) FILTER (header = 'cc') AS n_cc, count(DISTINCT id) AS n_emails,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM usable LEFT JOIN names USING (account_id, address) GROUP BY ALL
