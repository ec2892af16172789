WITH filings AS (
    SELECT account_id, id, blob_id, unnest(if(mailbox_ids = [], ['_unfiled'], mailbox_ids)) AS mailbox_id FROM archived
), rated AS (
    SELECT *,
        CASE WHEN id NOT SIMILAR TO '[A-Za-z0-9_-]{1,250}' THEN 'refused'
             WHEN mailbox_id NOT SIMILAR TO '[A-Za-z0-9_-]{1,250}' THEN 'refused'
             WHEN content_md5 IS NULL THEN 'no_blob' ELSE 'written' END AS status
    FROM filings LEFT JOIN messages USING (account_id, blob_id)
)
SELECT account_id, id, mailbox_id, mailbox_name, status,
    if(status = 'written', format('{}/{}.eml', mailbox_id, id), NULL) AS file_path,
    if(status = 'written', content_md5, NULL) AS content_md5
FROM rated
LEFT JOIN (SELECT account_id, id AS mailbox_id, name AS mailbox_name FROM folders) USING (account_id, mailbox_id)
