SELECT id_salon, create_date,
       CASE
           WHEN max(written_at) IS NULL THEN 'missing'
           WHEN max(received_at) IS NULL THEN 'orphan'
           WHEN max(written_at) < max(received_at) THEN 'stale'
       END AS finding,
       count(received_at) AS receipt_count, max(received_at) AS last_received, max(written_at) AS last_written
FROM (
    SELECT id_salon, create_date, received_at
    FROM receipts
    WHERE received_at >= '2025-04-14' AND received_at < '2025-06-01'
    UNION ALL BY NAME
    SELECT id_salon, create_date, written_at
    FROM whole_log
    WHERE id_salon IS NOT NULL AND create_date IS NOT NULL
)
GROUP BY id_salon, create_date
HAVING finding IS NOT NULL
