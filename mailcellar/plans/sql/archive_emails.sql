SELECT account_id, id, record_no, blob_id,
    array_to_string(mailbox_ids, ',') AS mailbox_ids, array_to_string(keywords, ',') AS keywords, received_at,
    coalesce(array_to_string(message_id, ','), '') AS message_id,
    addresses[1] AS from_addrs, addresses[2] AS to_addrs, addresses[3] AS cc_addrs, subject
FROM (
    SELECT *, [coalesce(array_to_string([concat(one.name, ' <', one.email, '>') FOR one IN entries], ','), '')
               FOR entries IN [from_addrs, to_addrs, cc_addrs]] AS addresses
    FROM archived
)
