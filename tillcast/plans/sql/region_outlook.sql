SELECT region, count(*) AS salon_count, count(revenue_month) AS forecast_count,
       sum(revenue_month) AS revenue_month, sum(revenue_week) AS revenue_week
FROM salons
LEFT JOIN (
    SELECT * FROM usable_log QUALIFY row_number() OVER (PARTITION BY id_salon ORDER BY recency DESC) = 1
) USING (id_salon)
WHERE closed_on IS NULL
GROUP BY region
