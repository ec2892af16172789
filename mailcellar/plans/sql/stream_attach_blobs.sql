SELECT account_id, blob_id, first_named_at, blob_landed_at,
    CASE WHEN blob_landed_at IS NULL THEN 'missing' WHEN first_named_at IS NULL THEN 'orphan'
         WHEN blob_landed_at > first_named_at + INTERVAL 1 HOUR THEN 'late' ELSE 'on_time' END AS status
FROM (SELECT account_id, blob_id, min(landed_at) AS first_named_at FROM deliveries WHERE accepted GROUP BY ALL)
FULL JOIN messages USING (account_id, blob_id)
