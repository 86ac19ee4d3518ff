SELECT id_salon, sale_date, count(*) AS sale_count, sum(total) AS revenue
FROM receipts
GROUP BY ALL
