-- The usable rows of the history. A higher `recency` is a later forecast.
SELECT *, create_date::DATE AS sale_date,
       dense_rank() OVER (ORDER BY batch_id, create_date, revenue_month, revenue_week) AS recency
FROM whole_log
WHERE id_salon IS NOT NULL AND create_date IS NOT NULL
  AND isfinite(revenue_month) AND isfinite(revenue_week)
