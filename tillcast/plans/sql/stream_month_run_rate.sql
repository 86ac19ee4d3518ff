SELECT *, month_to_date / days_elapsed * day(last_day(month_start)) AS projected_month
FROM (
    SELECT id_salon, date_trunc('month', sale_date)::DATE AS month_start, sum(total) AS month_to_date,
           day(max(sale_date))::INT AS days_elapsed
    FROM sales
    GROUP BY ALL
)
