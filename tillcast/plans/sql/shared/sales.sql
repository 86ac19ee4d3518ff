-- The usable sales in the input topic.
SELECT msg_partition, msg_offset, broker_time, payload, id_salon, create_date, total,
       create_date::DATE AS sale_date
FROM decoded_sales
WHERE id_salon IS NOT NULL AND create_date IS NOT NULL AND isfinite(total) AND abs(total) < 1e16
