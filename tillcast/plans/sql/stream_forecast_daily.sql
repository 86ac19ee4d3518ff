SELECT id_salon, sale_date::VARCHAR AS date_predict, count(*) AS sale_count, sum(total) AS total,
       25 * sum(total) AS revenue_month, 6 * sum(total) AS revenue_week
FROM sales
GROUP BY id_salon, sale_date
