SELECT id_salon, date_predict,
       CASE WHEN last_answer IS NULL THEN 'missing' ELSE 'stale' END AS reason,
       total, 25 * total AS revenue_month, 6 * total AS revenue_week
FROM (
    SELECT id_salon, sale_date::VARCHAR AS date_predict, sum(total) AS total,
           max(broker_time) AS last_sale
    FROM sales
    GROUP BY ALL
)
LEFT JOIN (
    SELECT id_salon, date_predict, max(broker_time) AS last_answer
    FROM complete_forecasts
    GROUP BY ALL
) USING (id_salon, date_predict)
WHERE last_answer IS NULL OR last_answer < last_sale
