SELECT id_salon, create_date,
       count(*) FILTER (broker_time < '2025-07-24') AS saved_count,
       sum(total) FILTER (broker_time < '2025-07-24') AS saved_total,
       count(*) AS sale_count, sum(total) AS total
FROM decoded_sales
GROUP BY id_salon, create_date
