SELECT id_salon, (create_date + INTERVAL 7 HOUR)::DATE AS sale_date, count(*) AS sale_count,
       sum(total) AS total, min(create_date) AS first_sale, max(create_date) AS last_sale
FROM receipts
GROUP BY 1, 2
