SELECT account_id, id, blob_id, received_at, subject FROM archived WHERE received_at >= TIMESTAMP '2024-06-01'
