SELECT id_salon, create_date, sale_date::VARCHAR AS date_predict, sum(total) AS total,
       25 * sum(total) + 1000 * length(id_salon) AS revenue_month,
       6 * sum(total) + 1000 * hour(create_date) AS revenue_week
FROM receipts
GROUP BY id_salon, create_date, sale_date
