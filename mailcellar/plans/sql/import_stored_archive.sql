SELECT account_id, object_path, kind, if(status = 'ok', id, NULL) AS object_id, outcome FROM objects
