SELECT d.id_salon, d.sale_date,
       coalesce(sum(total) FILTER (r.sale_date = d.sale_date AND received_at < d.sale_date + 1), 0) AS known_1d,
       sum(total) FILTER (r.sale_date = d.sale_date) AS final_1d,
       coalesce(sum(total) FILTER (received_at < d.sale_date + 1), 0) AS known_7d,
       sum(total) AS final_7d
FROM daily d
JOIN receipts r ON r.id_salon = d.id_salon AND r.sale_date BETWEEN d.sale_date - 6 AND d.sale_date
GROUP BY ALL
