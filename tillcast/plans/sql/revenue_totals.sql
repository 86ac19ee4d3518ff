SELECT id_salon, create_date, count(*) AS sale_count, sum(total) AS total
FROM all_receipts
GROUP BY ALL
