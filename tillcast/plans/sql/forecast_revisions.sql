SELECT id_salon, sale_date, count(*) AS version_count, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       arg_min(month, batch_id) AS first_month, arg_max(month, batch_id) AS last_month, max(step) AS largest_step
FROM (
    SELECT id_salon, sale_date, batch_id, arg_max(revenue_month, recency) AS month,
           abs(month - lag(month) OVER (PARTITION BY id_salon, sale_date ORDER BY batch_id)) AS step
    FROM usable_log
    GROUP BY id_salon, sale_date, batch_id
)
GROUP BY ALL
HAVING count(*) >= 2
