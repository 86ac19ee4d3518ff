WITH waits AS (
    SELECT s.broker_time::DATE AS arrival_date,
           date_diff('microsecond', s.broker_time, min(f.broker_time)) / 1e6 AS seconds
    FROM sales s
    LEFT JOIN deliveries f
      ON f.id_salon = s.id_salon AND f.date_predict = s.sale_date::VARCHAR
     AND f.broker_time BETWEEN s.broker_time AND s.broker_time + INTERVAL 1 HOUR
    GROUP BY s.msg_partition, s.msg_offset, s.broker_time
)
SELECT arrival_date, count(*) AS sale_count, count(seconds) AS answered_count,
       (list(seconds ORDER BY seconds NULLS LAST))[(50 * count(seconds) + 99) // 100] AS p50_seconds,
       (list(seconds ORDER BY seconds NULLS LAST))[(95 * count(seconds) + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds
FROM waits
GROUP BY arrival_date
