WITH polls AS (
    SELECT *, lag(landed_at) OVER (PARTITION BY account_id ORDER BY landed_at) AS poll_before
    FROM (SELECT DISTINCT account_id, landed_at FROM listings)
), listed AS (
    SELECT DISTINCT ON (account_id, id, landed_at) * FROM listings ORDER BY record_no DESC
), steps AS (
    SELECT account_id, id, seen_at, earlier.state AS was, later.state AS is_now
    FROM (SELECT polls.account_id, id, polls.landed_at AS seen_at, {'name': name, 'parent_id': parent_id} AS state
          FROM polls JOIN listed ON listed.account_id = polls.account_id AND listed.landed_at = poll_before) AS earlier
    FULL JOIN (SELECT account_id, id, landed_at AS seen_at, {'name': name, 'parent_id': parent_id} AS state
               FROM polls JOIN listed USING (account_id, landed_at) WHERE poll_before IS NOT NULL) AS later
    USING (account_id, id, seen_at)
)
SELECT account_id, id, seen_at,
    CASE WHEN was IS NULL THEN 'appeared' WHEN is_now IS NULL THEN 'vanished' ELSE 'renamed' END AS change,
    was.name AS old_value, is_now.name AS new_value
FROM steps WHERE was IS NULL OR is_now IS NULL OR was.name IS DISTINCT FROM is_now.name
UNION ALL
SELECT account_id, id, seen_at, 'moved', was.parent_id, is_now.parent_id
FROM steps WHERE was IS NOT NULL AND is_now IS NOT NULL AND was.parent_id IS DISTINCT FROM is_now.parent_id
