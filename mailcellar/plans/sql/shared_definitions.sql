-- What several statements build on. Times are UTC without a zone, and sets are sorted lists of their members.
WITH deliveries AS (
    SELECT DISTINCT ON (record_no)
        record_no, account_id, id, blob_id, subject, message_id, from_addrs, to_addrs, cc_addrs,
        coalesce(list_sort([flag.key FOR flag IN map_entries(mailbox_ids) IF flag.value]), []) AS mailbox_ids,
        coalesce(list_sort([flag.key FOR flag IN map_entries(keywords) IF flag.value]), []) AS keywords,
        make_timestamp(epoch_us(received_at)) AS received_at,
        make_timestamp(epoch_us(landed_at)) AS landed_at,
        coalesce(id <> '' AND blob_id <> '', false) AS accepted
    FROM emails
), archived AS (
    SELECT DISTINCT ON (account_id, id) * FROM deliveries WHERE accepted ORDER BY record_no
), present AS (
    SELECT DISTINCT ON (account_id, id) * FROM deliveries WHERE accepted ORDER BY record_no DESC
), listings AS (
    SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at) FROM mailboxes
), folders AS (
    SELECT DISTINCT ON (account_id, id) * FROM listings ORDER BY record_no DESC
), messages AS (
    SELECT DISTINCT
        account_id, blob_id, octet_length(content) AS size_bytes, md5(content) AS content_md5,
        make_timestamp(epoch_us(landed_at)) AS blob_landed_at
    FROM blobs
), page_sizes AS (
    SELECT account_id, CASE WHEN max_objects_in_get >= 1 THEN least(max_objects_in_get, 50) ELSE 50 END AS page_size
    FROM mail_accounts
), object_texts AS (
    SELECT *,
        CASE WHEN object_path SIMILAR TO '/emails/[^/]+/[^/]+\.json' THEN 'email'
             WHEN object_path SIMILAR TO '/blobs/[^/]+/[^/]+' THEN 'blob'
             WHEN object_path SIMILAR TO '/mailboxes/[^/]+\.json' THEN 'mailbox'
             WHEN object_path = '/progress/email.json' THEN 'progress'
             ELSE 'other' END AS kind,
        CASE WHEN encode(text) = content AND json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM (SELECT *, decode(content, 'replace') AS text FROM stored_objects)
), object_values AS (
    SELECT *,
        CASE WHEN kind = 'blob' THEN split_part(object_path, '/', 4)
             WHEN kind IN ('email', 'mailbox') THEN doc ->> 'id' END AS id,
        doc ->> 'blobId' AS blob_id,
        doc ->> 'subject' AS subject,
        make_timestamp(epoch_us(try_cast(regexp_extract(
            upper(doc ->> if(kind = 'progress', 'last_processed_date', 'receivedAt')),
            '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ))) AS stamp,
        [coalesce(list_sort([flag.key FOR flag IN map_entries(flags) IF flag.value]), [])
         FOR flags IN try_cast(json_extract(doc, ['mailboxIds', 'keywords', 'myRights']) AS MAP(TEXT, BOOL)[])] AS sets
    FROM object_texts
), object_statuses AS (
    SELECT *, sets[1] AS mailbox_ids, sets[2] AS keywords, sets[3] AS my_rights,
        CASE WHEN kind = 'other' THEN 'ignored'
             WHEN kind = 'blob' THEN 'ok'
             WHEN doc IS NULL OR kind = 'progress' AND stamp IS NULL THEN 'unreadable'
             WHEN kind = 'progress' OR id <> '' AND (kind = 'mailbox' OR blob_id <> '') THEN 'ok'
             ELSE 'no_key' END AS status
    FROM object_values
), objects AS (
    SELECT *,
        CASE WHEN status <> 'ok' THEN status WHEN row_number() OVER copies > 1 THEN 'duplicate'
             ELSE 'imported' END AS outcome
    FROM object_statuses
    WINDOW copies AS (PARTITION BY account_id, kind, status, id ORDER BY modified_at, object_path)
), imported_emails AS (
    SELECT * FROM objects WHERE kind = 'email' AND outcome = 'imported'
), imported_blobs AS (
    SELECT account_id, id AS blob_id, object_path, content FROM objects WHERE kind = 'blob' AND outcome = 'imported'
), marks AS (
    SELECT account_id, status AS mark_status, stamp AS mark FROM objects WHERE kind = 'progress'
)
