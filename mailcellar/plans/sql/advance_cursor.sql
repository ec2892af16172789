SELECT *, max(batch_latest) OVER days AS last_processed_date,
    coalesce(batch_latest > max(batch_latest) OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             batch_latest IS NOT NULL) AS advanced
FROM (
    SELECT account_id, strftime(landed_at, '%Y-%m-%d') AS batch_date, count(*) FILTER (accepted) AS n_records,
        max(received_at) FILTER (accepted) AS batch_latest
    FROM deliveries GROUP BY ALL
)
WINDOW days AS (PARTITION BY account_id ORDER BY batch_date)
