SELECT *
FROM (
    SELECT id_salon, broker_time AS silent_from,
           lead(broker_time) OVER (PARTITION BY id_salon ORDER BY broker_time) AS resumed_at,
           date_diff(
               'microsecond', silent_from, coalesce(resumed_at, (SELECT max(broker_time) FROM sale_objects))
           ) / 3600e6 AS silent_hours
    FROM (SELECT DISTINCT id_salon, broker_time FROM decoded_sales WHERE id_salon IS NOT NULL)
)
WHERE silent_hours > 48
