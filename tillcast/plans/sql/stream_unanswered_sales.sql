SELECT msg_partition, msg_offset, broker_time, id_salon, create_date, total
FROM sales s
WHERE NOT EXISTS (
    SELECT 1
    FROM deliveries f
    WHERE f.id_salon = s.id_salon AND f.date_predict = s.sale_date::VARCHAR
      AND f.broker_time BETWEEN s.broker_time AND s.broker_time + INTERVAL 600 SECOND
)
