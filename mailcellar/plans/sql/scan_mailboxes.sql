SELECT account_id, object_path, status, id,
    doc ->> 'name' AS name, doc ->> 'parentId' AS parent_id, doc ->> 'role' AS role,
    (doc ->> 'sortOrder')::BIGINT AS sort_order,
    (doc ->> 'totalEmails')::BIGINT AS total_emails, (doc ->> 'unreadEmails')::BIGINT AS unread_emails,
    (doc ->> 'totalThreads')::BIGINT AS total_threads, (doc ->> 'unreadThreads')::BIGINT AS unread_threads,
    array_to_string(my_rights, ',') AS my_rights, (doc ->> 'isSubscribed')::BOOL AS is_subscribed
FROM objects WHERE kind = 'mailbox'
