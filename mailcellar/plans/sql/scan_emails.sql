SELECT account_id, object_path, status, id, blob_id,
    array_to_string(mailbox_ids, ',') AS mailbox_ids, array_to_string(keywords, ',') AS keywords, stamp AS received_at,
    coalesce(array_to_string((doc -> 'messageId')::TEXT[], ','), absent) AS message_id,
    coalesce(addresses[1], absent) AS from_addrs, coalesce(addresses[2], absent) AS to_addrs,
    coalesce(addresses[3], absent) AS cc_addrs, subject
FROM (
    SELECT *, if(doc IS NULL, NULL, '') AS absent,
        [array_to_string([concat(one ->> 'name', ' <', one ->> 'email', '>') FOR one IN entries::JSON[]], ',')
         FOR entries IN json_extract(doc, ['from', 'to', 'cc'])] AS addresses
    FROM objects WHERE kind = 'email'
)
