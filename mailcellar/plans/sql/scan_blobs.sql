SELECT account_id, object_path, id AS blob_id, octet_length(content) AS size_bytes, md5(content) AS content_md5,
    split_part(object_path, '/', 3) = left(id, 2) AS in_place
FROM objects WHERE kind = 'blob'
