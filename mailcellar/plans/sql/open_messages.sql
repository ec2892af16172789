SELECT fetch_id, request.account_id, object_id AS blob_id,
    CASE WHEN NOT is_safe THEN 'refused' WHEN content IS NULL THEN 'not_found' ELSE 'written' END AS status,
    if(content IS NULL, NULL, object_id || '.eml') AS file_name,
    octet_length(content) AS size_bytes, md5(content) AS content_md5
FROM (
    SELECT *, object_id SIMILAR TO '[A-Za-z0-9_-]{1,250}' AS is_safe FROM fetch_requests WHERE kind = 'blob'
) AS request
LEFT JOIN stored_objects AS stored ON stored.account_id = request.account_id
    AND object_path = if(is_safe, format('/blobs/{}/{}', left(object_id, 2), object_id), NULL)
