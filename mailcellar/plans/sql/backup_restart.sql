WITH runs(run_no, sees_before) AS (
    VALUES (1, TIMESTAMP '2024-02-15'), (2, TIMESTAMP '2024-04-01'), (3, TIMESTAMP 'infinity')
), visible AS (
    SELECT * FROM deliveries JOIN runs ON landed_at < sees_before WHERE accepted
), after_first AS (
    SELECT DISTINCT ON (account_id, id) * FROM visible
    WHERE run_no = 1 AND received_at >= TIMESTAMP '1970-01-01' ORDER BY record_no
), after_second AS (
    SELECT DISTINCT ON (account_id, id) * FROM (
        FROM after_first UNION ALL FROM visible WHERE run_no = 2 AND received_at >= (
            SELECT coalesce(max(received_at) - INTERVAL 1 SECOND, TIMESTAMP '1970-01-01')
            FROM after_first WHERE after_first.account_id = visible.account_id))
    ORDER BY run_no, record_no
), after_third AS (
    SELECT DISTINCT ON (account_id, id) * FROM (
        FROM after_second UNION ALL FROM visible WHERE run_no = 3 AND received_at >= (
            SELECT coalesce(max(received_at) - INTERVAL 1 SECOND, TIMESTAMP '1970-01-01')
            FROM after_second WHERE after_second.account_id = visible.account_id))
    ORDER BY run_no, record_no
), completed AS (
    SELECT account_id, blob_id, received_at, run_no AS archived_run,
        (SELECT min(run_no) FROM runs WHERE runs.run_no >= email.run_no AND blob_landed_at < runs.sees_before)
            AS completed_run
    FROM after_third AS email LEFT JOIN messages USING (account_id, blob_id)
), mail AS (
    SELECT *, min(completed_run) OVER (PARTITION BY account_id, blob_id) AS blob_run FROM completed
), listed AS (
    SELECT account_id, run_no, count(DISTINCT id) AS n_listed
    FROM listings JOIN runs ON landed_at < sees_before GROUP BY ALL
)
SELECT account_id, run_no,
    count(*) FILTER (archived_run = run_no) AS n_emails,
    count(DISTINCT blob_id) FILTER (blob_run = run_no) AS n_blobs,
    count(*) FILTER (completed_run = run_no AND search_enabled) AS n_indexed,
    coalesce(any_value(n_listed), 0) AS n_mailboxes,
    max(received_at) FILTER (archived_run <= run_no) AS last_processed_date
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM mail_accounts)
LEFT JOIN listed USING (account_id, run_no) LEFT JOIN mail USING (account_id)
GROUP BY account_id, run_no
