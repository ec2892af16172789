SELECT account_id, id, 1.0::DOUBLE AS score
FROM archived SEMI JOIN messages USING (account_id, blob_id)
WHERE list_has_any([lower(run) FOR run IN regexp_extract_all(subject, '[\p{L}\p{N}]+')],
                   ['refund', 'receipt', 'voucher'])
