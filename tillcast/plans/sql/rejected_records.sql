SELECT msg_partition, msg_offset,
       CASE
           WHEN blank THEN 'empty'
           WHEN doc IS NULL OR (time_type <> 'NULL' AND create_date IS NULL)
                            OR (total_type <> 'NULL' AND total IS NULL) THEN 'malformed'
           WHEN id_salon IS NULL OR create_date IS NULL OR total IS NULL THEN 'missing_field'
           WHEN NOT isfinite(total) OR abs(total) >= 1e16 THEN 'bad_amount'
       END AS reason,
       octet_length(payload) AS payload_bytes
FROM decoded_sales
WHERE reason IS NOT NULL
