SELECT record_no, problem, account_id, id FROM (
    UNPIVOT (
        SELECT record_no, account_id, id,
            coalesce(id, '') = '' AS missing_id,
            coalesce(blob_id, '') = '' AS missing_blob_id,
            id NOT SIMILAR TO '[A-Za-z0-9_-]{0,250}' AS unsafe_id,
            blob_id NOT SIMILAR TO '[A-Za-z0-9_-]{0,250}' AS unsafe_blob_id,
            received_at IS NULL AS no_time,
            received_at < TIMESTAMP '1970-01-01' AS before_epoch,
            received_at > landed_at AS future_time,
            mailbox_ids = [] AS no_mailbox,
            NOT list_has_all(coalesce(known, []), mailbox_ids) AS unknown_mailbox
        FROM deliveries LEFT JOIN (SELECT account_id, list(id) AS known FROM folders GROUP BY ALL) USING (account_id)
    ) ON COLUMNS(* EXCLUDE (record_no, account_id, id)) INTO NAME problem VALUE applies
) WHERE applies
