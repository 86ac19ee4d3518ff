SELECT id_salon, sale_date, count(*) AS sale_count, sum(total) AS total,
       (SELECT max(broker_time) FROM sale_objects) >= sale_date + INTERVAL 9 DAY AS is_final
FROM sales
WHERE create_date BETWEEN broker_time - INTERVAL 8 DAY AND broker_time + INTERVAL 1 DAY
GROUP BY id_salon, sale_date
