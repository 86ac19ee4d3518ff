-- Every calendar day from a salon's first receipt to its last.
SELECT id_salon, sale_date, coalesce(sale_count, 0) AS sale_count, coalesce(revenue, 0) AS revenue
FROM (
    SELECT id_salon, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily
    GROUP BY id_salon
)
LEFT JOIN daily USING (id_salon, sale_date)
