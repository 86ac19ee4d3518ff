SELECT row_number() OVER (
           ORDER BY batch_id, id_salon NULLS FIRST, create_date NULLS FIRST,
                    revenue_month NULLS FIRST, revenue_week NULLS FIRST
       ) - 1 AS position,
       batch_id, id_salon, revenue_month, revenue_week
FROM (
    SELECT * REPLACE (CASE WHEN isfinite(revenue_month) THEN revenue_month END AS revenue_month,
                      CASE WHEN isfinite(revenue_week) THEN revenue_week END AS revenue_week)
    FROM whole_log
)
