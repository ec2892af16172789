WITH sets AS (
    SELECT account_id, id, unnest(['mailbox', 'keyword']) AS kind,
        unnest([archived.mailbox_ids, archived.keywords]) AS was,
        unnest([present.mailbox_ids, present.keywords]) AS is_now
    FROM archived JOIN present USING (account_id, id)
)
SELECT account_id, id, kind || if(list_contains(was, member), '_removed', '_added') AS change, member
FROM (SELECT *, unnest(was || is_now) AS member FROM sets)
WHERE list_contains(was, member) <> list_contains(is_now, member)
