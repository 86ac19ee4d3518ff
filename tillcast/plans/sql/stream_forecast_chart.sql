SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS forecast_count,
       min(revenue_month) AS month_min, avg(revenue_month) AS month_mean, max(revenue_month) AS month_max,
       min(revenue_week) AS week_min, avg(revenue_week) AS week_mean, max(revenue_week) AS week_max
FROM complete_forecasts
GROUP BY ALL
