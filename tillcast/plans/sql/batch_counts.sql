SELECT batch_id, max(written_at) AS written_at, count(*) AS row_count,
       count(DISTINCT (id_salon, create_date)) AS key_count, count(DISTINCT id_salon) AS salon_count,
       count(*) FILTER ((isfinite(revenue_month) AND isfinite(revenue_week)) IS NOT TRUE) AS missing_count
FROM whole_log
GROUP BY batch_id
