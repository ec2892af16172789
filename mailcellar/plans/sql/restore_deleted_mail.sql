WITH listed AS (
    SELECT account_id, list(id) AS ids
    FROM (SELECT * FROM listings QUALIFY landed_at = max(landed_at) OVER (PARTITION BY account_id))
    GROUP BY account_id
), deleted AS (
    SELECT e.account_id, e.id, e.blob_id, e.stamp, e.keywords, e.mailbox_ids, coalesce(ids, []) AS ids, b.content,
        CASE WHEN e.id NOT SIMILAR TO '[A-Za-z0-9_-]{1,250}' THEN 'refused' WHEN b.content IS NULL THEN 'no_blob'
             ELSE 'written' END AS status
    FROM imported_emails e ANTI JOIN deliveries USING (account_id, id)
    LEFT JOIN imported_blobs b USING (account_id, blob_id) LEFT JOIN listed USING (account_id)
)
SELECT account_id, id, blob_id, stamp AS received_at, array_to_string(keywords, ',') AS keywords,
    array_to_string([box FOR box IN deleted.mailbox_ids IF list_contains(ids, box)], ',') AS mailbox_ids,
    array_to_string([box FOR box IN deleted.mailbox_ids IF NOT list_contains(ids, box)], ',') AS gone_mailbox_ids,
    status, if(status = 'written', octet_length(content), NULL) AS size_bytes,
    if(status = 'written', md5(content), NULL) AS content_md5
FROM deleted
