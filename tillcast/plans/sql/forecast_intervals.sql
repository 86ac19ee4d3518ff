WITH calibration AS (
    SELECT list_sort(list(actual_week / revenue_week)) AS ratios, count(*) AS n
    FROM judged_forecasts
    WHERE revenue_week > 0 AND sale_date <= '2025-05-03'
)
SELECT id_salon, sale_date, revenue_week,
       revenue_week * (SELECT ratios[(10 * n + 99) // 100] FROM calibration) AS lower_week,
       revenue_week * (SELECT ratios[(90 * n + 99) // 100] FROM calibration) AS upper_week,
       actual_week
FROM judged_forecasts
WHERE revenue_week > 0 AND sale_date BETWEEN '2025-05-11' AND '2025-06-23'
