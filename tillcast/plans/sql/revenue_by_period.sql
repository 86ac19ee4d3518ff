WITH totals AS (
    SELECT id_salon, period, date_trunc(period, sale_date)::DATE AS period_start, count(*) AS sale_count,
           count(DISTINCT sale_date) AS trading_days, sum(total) AS revenue, sum(least(total, 0)) AS refunds
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM receipts)
    GROUP BY ALL
)
SELECT now.*, before.revenue AS previous_revenue,
       CASE WHEN before.revenue >= 0.01 THEN now.revenue / before.revenue END AS growth_factor
FROM totals now
LEFT JOIN totals before
  ON before.id_salon = now.id_salon AND before.period = now.period
 AND before.period_start = date_trunc(now.period, now.period_start - 1)
