-- Each trading day with the revenue that followed it.
SELECT d.id_salon, d.sale_date, d.revenue,
       coalesce(sum(later.revenue) FILTER (later.sale_date <= d.sale_date + 7), 0) AS actual_week,
       coalesce(sum(later.revenue), 0) AS actual_month
FROM daily d
LEFT JOIN daily later
  ON later.id_salon = d.id_salon AND later.sale_date BETWEEN d.sale_date + 1 AND d.sale_date + 30
GROUP BY ALL
