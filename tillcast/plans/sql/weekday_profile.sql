SELECT id_salon, isodow(sale_date)::INT AS weekday, count(*) AS day_count, avg(revenue) AS mean_revenue,
       CASE WHEN min(typical) >= 0.01 THEN avg(revenue) / min(typical) END AS weekday_index
FROM (
    SELECT *, avg(revenue) OVER (PARTITION BY id_salon) AS typical
    FROM gap_free_days
    QUALIFY count(*) OVER (PARTITION BY id_salon) >= 28
)
GROUP BY ALL
