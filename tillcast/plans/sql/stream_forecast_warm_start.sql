SELECT *, 25 * total AS revenue_month, 6 * total AS revenue_week
FROM (
    SELECT id_salon, sale_date::VARCHAR AS date_predict, daily.revenue AS starting_total,
           coalesce(daily.revenue, 0) + sum(sales.total) AS total
    FROM sales
    LEFT JOIN daily USING (id_salon, sale_date)
    GROUP BY id_salon, sale_date, daily.revenue
)
