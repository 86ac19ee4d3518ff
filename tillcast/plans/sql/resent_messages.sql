SELECT msg_partition, msg_offset, id_salon, total,
       lag(msg_partition) OVER same AS previous_partition, lag(msg_offset) OVER same AS previous_offset,
       date_diff('microsecond', lag(broker_time) OVER same, broker_time) / 1e6 AS gap_seconds
FROM sales
WINDOW same AS (PARTITION BY payload ORDER BY broker_time, msg_partition, msg_offset)
QUALIFY gap_seconds <= 600
