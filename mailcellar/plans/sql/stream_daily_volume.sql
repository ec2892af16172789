SELECT account_id, coalesce(strftime(received_at, '%Y-%m-%d'), 'unknown') AS received_date, count(*) AS n_emails,
    count(*) FILTER (delay > 3600) AS n_late, max(delay) AS max_delay_seconds
FROM (SELECT *, floor((epoch_us(landed_at) - epoch_us(received_at)) / 1e6)::BIGINT AS delay FROM archived)
GROUP BY ALL
