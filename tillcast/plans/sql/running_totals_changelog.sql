SELECT date_trunc('hour', broker_time) AS batch_start, id_salon, create_date, sum(total) AS added,
       sum(sum(total)) OVER so_far AS total, row_number() OVER so_far AS revision
FROM sales
GROUP BY batch_start, id_salon, create_date
WINDOW so_far AS (PARTITION BY id_salon, create_date ORDER BY batch_start)
