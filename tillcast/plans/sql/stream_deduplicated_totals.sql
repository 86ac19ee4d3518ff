SELECT id_salon, sale_date, count(*) AS sale_count, sum(total) AS total
FROM (SELECT DISTINCT id_salon, sale_date, create_date, total FROM sales)
GROUP BY ALL
