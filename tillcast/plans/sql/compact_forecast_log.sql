SELECT DISTINCT *
FROM whole_log
QUALIFY written_at >= '2025-05-18'
     OR batch_id = max(batch_id) FILTER (written_at < '2025-05-18') OVER (PARTITION BY id_salon, create_date)
