SELECT DISTINCT * EXCLUDE (is_object, broker_time, last_seen)
FROM deliveries
LEFT JOIN (
    SELECT msg_partition, max(msg_offset) AS last_seen
    FROM forecast_messages
    WHERE make_timestamp(epoch_us(broker_time)) < '2025-08-01'
    GROUP BY msg_partition
) USING (msg_partition)
WHERE is_object AND (last_seen IS NULL OR msg_offset > last_seen)
