SELECT msg_partition, msg_offset, broker_time, id_salon, revenue_month,
       lag(revenue_month) OVER (PARTITION BY id_salon ORDER BY broker_time, msg_partition, msg_offset)
           AS previous_month,
       revenue_month / previous_month AS change_factor
FROM complete_forecasts
WHERE revenue_month > 0
QUALIFY revenue_month > 2 * previous_month OR revenue_month < previous_month / 2
