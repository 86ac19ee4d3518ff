SELECT id_salon, create_date, sum(total) FILTER (broker_time < '2025-07-24') AS total_at_stop,
       sum(total) AS total, 25 * sum(total) AS revenue_month, 6 * sum(total) AS revenue_week
FROM sales
GROUP BY id_salon, create_date
