SELECT *, sum(revenue) OVER (by_day ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (by_day ROWS 29 PRECEDING) AS revenue_30d
FROM gap_free_days
WINDOW by_day AS (PARTITION BY id_salon ORDER BY sale_date)
