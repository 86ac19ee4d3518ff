SELECT id_salon, horizon, count(*) AS forecast_count, avg(forecast - actual) AS bias,
       avg(abs(forecast - actual)) AS mae, sum(abs(forecast - actual)) / nullif(sum(abs(actual)), 0) AS wape
FROM judged_forecasts, LATERAL (VALUES
    ('week', revenue_week, actual_week), ('month', revenue_month, actual_month)
) AS horizons (horizon, forecast, actual)
WHERE sale_date <= '2025-05-31'
GROUP BY ALL
