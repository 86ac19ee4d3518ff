SELECT id_salon, sale_date::VARCHAR AS date_predict,
       25 * sum(total::VARCHAR::DECIMAL(18, 2))::DOUBLE AS revenue_month,
       6 * sum(total::VARCHAR::DECIMAL(18, 2))::DOUBLE AS revenue_week
FROM receipts
GROUP BY id_salon, sale_date
