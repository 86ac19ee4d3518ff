WITH moving AS (
    SELECT *, translate(trim(id_salon, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS listed
    FROM daily
    WHERE id_salon NOT IN (SELECT id_salon FROM salons) AND listed IN (SELECT id_salon FROM salons)
), corrections AS (
    SELECT id_salon, sale_date, 'withdrawn' AS action, revenue AS old_total, NULL::DOUBLE AS total
    FROM moving
    UNION ALL
    SELECT id_salon, sale_date, CASE WHEN revenue IS NULL THEN 'created' ELSE 'revised' END,
           revenue, gain + coalesce(revenue, 0)
    FROM (SELECT listed AS id_salon, sale_date, sum(revenue) AS gain FROM moving GROUP BY 1, 2)
    LEFT JOIN daily USING (id_salon, sale_date)
)
SELECT id_salon, sale_date::VARCHAR AS date_predict, action, old_total, total,
       25 * total AS revenue_month, 6 * total AS revenue_week
FROM corrections
