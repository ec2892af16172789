-- Walks down from the folders without a known parent. What is never reached lies in or below a loop.
WITH RECURSIVE reached AS (
    SELECT account_id, id, if(parent_id IS NULL, 'ok', 'orphan') AS status, id AS root_id, 0 AS depth,
        coalesce(name, '') AS full_path
    FROM folders ANTI JOIN (SELECT account_id, id AS parent_id FROM folders) USING (account_id, parent_id)
    UNION ALL
    SELECT child.account_id, child.id, status, root_id, depth + 1, concat(full_path, '/', child.name)
    FROM reached JOIN folders AS child ON child.account_id = reached.account_id AND child.parent_id = reached.id
)
SELECT account_id, id, coalesce(status, 'cycle') AS status, root_id, depth, full_path
FROM folders LEFT JOIN reached USING (account_id, id)
