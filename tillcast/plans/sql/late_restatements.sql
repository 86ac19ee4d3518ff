SELECT id_salon, sale_date, sum(total) FILTER (NOT late) AS closed_total, count(*) FILTER (late) AS late_count,
       sum(total) FILTER (late) AS late_total, sum(total) AS final_total, max(received_at) AS last_received
FROM (SELECT *, received_at >= sale_date + INTERVAL 9 DAY AS late FROM receipts)
GROUP BY ALL
HAVING bool_or(late)
