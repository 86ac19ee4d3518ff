WITH ranked AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, id_salon, sum(total) AS revenue,
           row_number() OVER (PARTITION BY month_start ORDER BY round(sum(total), 2) DESC, id_salon) AS place,
           sum(sum(total)) OVER (PARTITION BY month_start) AS chain
    FROM receipts
    GROUP BY month_start, id_salon
)
SELECT now.month_start, now.place, now.id_salon, now.revenue,
       CASE WHEN now.chain >= 0.01 THEN now.revenue / now.chain END AS revenue_share,
       before.place AS previous_place
FROM ranked now
LEFT JOIN ranked before
  ON before.id_salon = now.id_salon AND before.month_start = now.month_start - INTERVAL 1 MONTH
WHERE now.place <= 10
