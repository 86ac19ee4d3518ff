SELECT id_salon, sale_date, revenue, median_revenue, spread, (revenue - median_revenue) / spread AS score
FROM daily
JOIN (
    SELECT id_salon, median(revenue) AS median_revenue, mad(revenue) AS spread
    FROM daily
    GROUP BY id_salon
    HAVING count(*) >= 28
) USING (id_salon)
WHERE spread >= 0.01 AND abs(revenue - median_revenue) > 5 * spread
