WITH records AS (
    SELECT topic, msg_partition, msg_offset, count(*) AS copies,
           msg_offset - lag(msg_offset) OVER by_offset AS step,
           min(broker_time) < lag(min(broker_time)) OVER by_offset AS reversed
    FROM (
        SELECT 'input' AS topic, * FROM sale_messages
        UNION ALL
        SELECT 'output', * FROM forecast_messages
    )
    GROUP BY topic, msg_partition, msg_offset
    WINDOW by_offset AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS record_count, sum(copies - 1)::BIGINT AS repeat_count,
       count(*) FILTER (step > 1) AS gap_count, coalesce(sum(step - 1), 0)::BIGINT AS missing_count,
       count(*) FILTER (reversed) AS reversal_count
FROM records
GROUP BY ALL
