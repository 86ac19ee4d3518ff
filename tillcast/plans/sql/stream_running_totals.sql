-- Three batches, each covering a third of the time from the first message to the last.
WITH span AS (
    SELECT min(epoch_us(broker_time)) AS first,
           max(epoch_us(broker_time)) - min(epoch_us(broker_time)) + 1 AS length
    FROM sale_messages
), batched AS (
    SELECT decoded_sales.*, dense_rank() OVER (
               ORDER BY (epoch_us(broker_time) >= first + length // 3)::INT
                      + (epoch_us(broker_time) >= first + length * 2 // 3)::INT
           ) - 1 AS batch_id
    FROM decoded_sales, span
)
SELECT batch_id, id_salon, create_date, (sum(count(*)) OVER so_far)::BIGINT AS sale_count,
       sum(sum(total)) OVER so_far AS total
FROM batched
GROUP BY batch_id, id_salon, create_date
WINDOW so_far AS (PARTITION BY id_salon, create_date ORDER BY batch_id)
