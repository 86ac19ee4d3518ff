-- The latest forecast per salon and day, with the revenue that followed it.
SELECT f.id_salon, f.sale_date, f.revenue_month, f.revenue_week,
       coalesce(sum(later.revenue) FILTER (later.sale_date <= f.sale_date + 7), 0) AS actual_week,
       coalesce(sum(later.revenue), 0) AS actual_month
FROM (
    SELECT * FROM usable_log
    QUALIFY row_number() OVER (PARTITION BY id_salon, sale_date ORDER BY recency DESC) = 1
) f
LEFT JOIN daily later
  ON later.id_salon = f.id_salon AND later.sale_date BETWEEN f.sale_date + 1 AND f.sale_date + 30
GROUP BY ALL
