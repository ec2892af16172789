SELECT account_id, id, record_no, name, parent_id, role, sort_order, total_emails, unread_emails, total_threads,
    unread_threads,
    coalesce(array_to_string(list_sort([flag.key FOR flag IN map_entries(my_rights) IF flag.value]), ','), '')
        AS my_rights,
    is_subscribed,
    landed_at < (SELECT max(landed_at) FROM listings WHERE listings.account_id = folders.account_id) AS vanished
FROM folders
