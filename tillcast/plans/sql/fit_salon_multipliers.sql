WITH cases AS (
    SELECT * FROM outcomes WHERE sale_date <= '2025-05-31' AND revenue >= 0.01
), factors AS (
    SELECT id_salon, count(*) AS case_count,
           sum(revenue * actual_month) / sum(revenue ** 2) AS month_factor,
           sum(revenue * actual_week) / sum(revenue ** 2) AS week_factor
    FROM cases
    GROUP BY id_salon
    HAVING count(*) >= 14
)
SELECT id_salon, case_count,
       month_factor, sqrt(avg((actual_month - month_factor * revenue) ** 2)) AS month_rmse,
       week_factor, sqrt(avg((actual_week - week_factor * revenue) ** 2)) AS week_rmse
FROM cases JOIN factors USING (id_salon)
GROUP BY ALL
