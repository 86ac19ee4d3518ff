WITH cases AS (
    SELECT o.id_salon, o.sale_date, o.revenue, o.actual_week, o.actual_month,
           sum(past.revenue) FILTER (past.sale_date > o.sale_date - 7) AS last_7,
           sum(past.revenue) FILTER (past.sale_date > o.sale_date - 28) AS last_28,
           sum(past.revenue) AS last_30
    FROM outcomes o
    JOIN daily past ON past.id_salon = o.id_salon AND past.sale_date BETWEEN o.sale_date - 29 AND o.sale_date
    WHERE o.sale_date <= '2025-05-31'
    GROUP BY ALL
)
SELECT method, horizon, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS case_count,
       avg(abs(forecast - actual)) AS mae, sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS wape
FROM cases, LATERAL (VALUES
    ('placeholder', 'week', 6 * revenue, actual_week), ('placeholder', 'month', 25 * revenue, actual_month),
    ('last_period', 'week', last_7, actual_week), ('last_period', 'month', last_30, actual_month),
    ('mean_28', 'week', last_28 * 7 / 28, actual_week), ('mean_28', 'month', last_28 * 30 / 28, actual_month)
) AS rules (method, horizon, forecast, actual)
GROUP BY ALL
