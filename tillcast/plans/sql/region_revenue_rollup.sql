SELECT date_trunc('month', sale_date)::DATE AS month_start,
       CASE grouping(region, id_salon) WHEN 0 THEN 'salon' WHEN 1 THEN 'region' ELSE 'chain' END AS level,
       region, id_salon, count(DISTINCT counted_id) AS salon_count, count(*) AS sale_count, sum(total) AS revenue
FROM (SELECT *, id_salon AS counted_id FROM receipts LEFT JOIN salons USING (id_salon))
GROUP BY month_start, ROLLUP (region, id_salon)
