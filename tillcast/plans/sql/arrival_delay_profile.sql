SELECT limit_days, count(total) AS late_count, count(DISTINCT id_salon) AS salon_count,
       coalesce(sum(total), 0) AS late_revenue,
       count(total) / nullif((SELECT count(*) FROM sales), 0) AS late_share
FROM (SELECT unnest([0, 1, 2, 4, 8, 16, 32]) AS limit_days)
LEFT JOIN sales ON broker_time > create_date + to_days(limit_days)
GROUP BY limit_days
