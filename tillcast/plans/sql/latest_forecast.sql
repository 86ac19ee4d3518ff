SELECT id_salon, create_date, sale_date::VARCHAR AS date_predict, max(batch_id) AS batch_id,
       arg_max(revenue_month, recency) AS revenue_month, arg_max(revenue_week, recency) AS revenue_week,
       count(DISTINCT batch_id) AS version_count
FROM usable_log
GROUP BY id_salon, create_date, sale_date
