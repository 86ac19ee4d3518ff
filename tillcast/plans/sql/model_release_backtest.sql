SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY mae, release_id) AS error_rank
FROM (
    SELECT release_id, horizon, count(*) AS case_count,
           avg(abs(base + slope * revenue * weekday_factors[isodow(sale_date)] - actual)) AS mae
    FROM outcomes
    JOIN releases ON sale_date <= '2025-05-31', LATERAL (VALUES
        ('week', week_base, week_slope, actual_week), ('month', month_base, month_slope, actual_month)
    ) AS horizons (horizon, base, slope, actual)
    GROUP BY ALL
)
