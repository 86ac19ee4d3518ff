WITH known AS (
    SELECT * FROM receipts WHERE received_at < '2025-07-01'
), recent AS (
    SELECT id_salon, sale_date, (DATE '2025-06-30' - sale_date)::INT AS age_days, sum(total) AS known_total
    FROM known
    WHERE sale_date BETWEEN '2025-06-23' AND '2025-06-30'
    GROUP BY ALL
), by_age AS (
    SELECT age_days, sum(total) FILTER (received_at::DATE <= sale_date + age_days) AS part, sum(total) AS whole
    FROM (SELECT *, unnest(range(8))::INT AS age_days FROM known WHERE sale_date <= '2025-05-31')
    GROUP BY age_days
)
SELECT recent.*, CASE WHEN part > 0 AND whole > 0 THEN part / whole END AS completeness,
       known_total / completeness AS estimated_total
FROM recent LEFT JOIN by_age USING (age_days)
