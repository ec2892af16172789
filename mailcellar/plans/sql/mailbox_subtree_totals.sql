WITH RECURSIVE subtrees AS (
    SELECT account_id, id, id AS member FROM folders
    UNION
    SELECT subtrees.account_id, subtrees.id, child.id
    FROM subtrees JOIN folders AS child ON child.account_id = subtrees.account_id AND child.parent_id = member
), filings AS (
    SELECT account_id, id AS email_id, size_bytes, unnest(mailbox_ids) AS member
    FROM archived LEFT JOIN messages USING (account_id, blob_id)
), held AS (
    SELECT account_id, id, email_id, size_bytes, bool_or(member = id) AS is_direct
    FROM subtrees JOIN filings USING (account_id, member) GROUP BY ALL
)
SELECT account_id, id, n_mailboxes, count(*) FILTER (is_direct) AS n_direct, count(email_id) AS n_emails,
    coalesce(sum(size_bytes), 0)::BIGINT AS mail_bytes
FROM (SELECT account_id, id, count(*) AS n_mailboxes FROM subtrees GROUP BY ALL) LEFT JOIN held USING (account_id, id)
GROUP BY ALL
