WITH first_run AS (
    SELECT DISTINCT ON (account_id, id) *, 1 AS archived_run FROM deliveries
    WHERE accepted AND landed_at < TIMESTAMP '2024-04-01' AND received_at >= TIMESTAMP '1970-01-01' ORDER BY record_no
), cursors AS (
    SELECT account_id, max(received_at) - INTERVAL 1 SECOND AS resume_from FROM first_run GROUP BY ALL
), second_run AS (
    SELECT DISTINCT ON (account_id, id) deliveries.*, 2 AS archived_run
    FROM deliveries LEFT JOIN cursors USING (account_id) ANTI JOIN first_run USING (account_id, id)
    WHERE accepted AND received_at >= coalesce(resume_from, TIMESTAMP '1970-01-01') ORDER BY record_no
)
SELECT account_id, id, record_no, blob_id, received_at, archived_run,
    CASE WHEN blob_landed_at < TIMESTAMP '2024-04-01' THEN archived_run
         WHEN blob_landed_at IS NOT NULL THEN 2 END AS blob_run,
    blob_landed_at IS NOT NULL AND search_enabled IS TRUE AS indexed
FROM (FROM first_run UNION ALL FROM second_run)
LEFT JOIN messages USING (account_id, blob_id) LEFT JOIN mail_accounts USING (account_id)
