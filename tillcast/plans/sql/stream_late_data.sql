SELECT id_salon, create_date, count(*) AS sale_count, sum(total) AS total
FROM decoded_sales
GROUP BY ALL
