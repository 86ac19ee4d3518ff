SELECT id_salon, date_predict, revenue_month, revenue_week, broker_time, msg_partition, msg_offset
FROM complete_forecasts
QUALIFY row_number() OVER (
    PARTITION BY id_salon, date_predict ORDER BY broker_time DESC, msg_partition DESC, msg_offset DESC
) = 1
