SELECT account_id, coalesce(mark_status, 'none') AS status, mark AS last_processed_date,
    if(mark_status IS NULL, TIMESTAMP '1970-01-01', mark - INTERVAL 1 SECOND) AS resume_from
FROM mail_accounts LEFT JOIN marks USING (account_id)
