WITH open_salons AS (
    SELECT s.id_salon, region, opened_on, coalesce(sum(revenue), 0) AS revenue
    FROM salons s
    LEFT JOIN daily d
      ON d.id_salon = s.id_salon AND sale_date BETWEEN greatest(opened_on, '2025-06-01') AND '2025-06-30'
    WHERE opened_on IS NOT NULL AND closed_on IS NULL
    GROUP BY ALL
), established AS (
    SELECT * FROM open_salons WHERE opened_on < '2025-06-01'
), newcomers AS (
    SELECT id_salon, greatest(DATE '2025-06-30' - opened_on + 1, 0)::INT AS days_open, revenue AS own_revenue,
           coalesce((SELECT avg(e.revenue) FROM established e WHERE e.region = s.region),
                    (SELECT avg(revenue) FROM established)) / 30 AS peer_daily
    FROM open_salons s
    WHERE opened_on >= '2025-06-01'
)
SELECT *, 7 * (own_revenue + 14 * peer_daily) / (days_open + 14) AS revenue_week,
       30 * (own_revenue + 14 * peer_daily) / (days_open + 14) AS revenue_month
FROM newcomers
