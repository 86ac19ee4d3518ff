WITH splits AS (
    SELECT id_salon, sale_date AS shift_date,
           avg(revenue) OVER earlier AS mean_before, avg(revenue) OVER later AS mean_after,
           var_pop(revenue) OVER earlier * count(*) OVER earlier
               + var_pop(revenue) OVER later * count(*) OVER later AS cost,
           var_pop(revenue) OVER salon * count(*) OVER salon AS squares
    FROM gap_free_days
    WINDOW salon AS (PARTITION BY id_salon),
           earlier AS (salon ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (salon ORDER BY sale_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) FILTER (sale_count > 0) OVER salon >= 56
        AND count(*) OVER earlier >= 14 AND count(*) OVER later >= 14
)
SELECT id_salon, shift_date, mean_before, mean_after, 1 - cost / nullif(squares, 0) AS explained
FROM splits
QUALIFY row_number() OVER (PARTITION BY id_salon ORDER BY round(explained, 12) DESC, shift_date) = 1
