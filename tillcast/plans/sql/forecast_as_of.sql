SELECT as_of, id_salon, batch_id, create_date, revenue_month, revenue_week
FROM (
    SELECT unnest(generate_series(
               date_trunc('week', min(written_at)) + INTERVAL 7 DAY,
               date_trunc('week', max(written_at)) + INTERVAL 7 DAY,
               INTERVAL 7 DAY
           )) AS as_of
    FROM usable_log
)
JOIN usable_log ON written_at < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, id_salon ORDER BY recency DESC) = 1
