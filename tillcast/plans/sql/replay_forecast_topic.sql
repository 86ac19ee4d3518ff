SELECT DISTINCT msg_partition, msg_offset, id_salon, date_predict, revenue_month, revenue_week,
       CASE
           WHEN NOT is_object THEN 'malformed'
           WHEN id_salon IS NULL OR date_predict IS NULL
             OR revenue_month IS NULL OR revenue_week IS NULL THEN 'incomplete'
           ELSE 'ok'
       END AS status
FROM deliveries
