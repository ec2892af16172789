WITH dated AS (
    SELECT account_id, id, landed_at::DATE AS day, if(received_at >= '1970-01-01', received_at, NULL) AS received_at
    FROM deliveries WHERE accepted
), marked AS (
    SELECT *, max(received_at) OVER (
        PARTITION BY account_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark
    FROM dated
), tried AS (
    SELECT account_id, id, overlap_seconds,
        bool_or(received_at >= coalesce(mark - to_seconds(overlap_seconds), '1970-01-01')) AS taken
    FROM (SELECT *, unnest([1, 3600, 86400, 604800, 2592000])::BIGINT AS overlap_seconds FROM marked)
    GROUP BY ALL
)
SELECT account_id, overlap_seconds, count(*) AS n_emails, count(*) FILTER (NOT taken) AS n_missed,
    count(*) FILTER (taken IS NULL) AS n_undated
FROM tried GROUP BY ALL
