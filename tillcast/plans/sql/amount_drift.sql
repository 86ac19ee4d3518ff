WITH banded AS (
    SELECT id_salon, date_trunc('month', sale_date)::DATE AS month_start,
           least(greatest(floor(total / 500000), 0), 10) AS band
    FROM receipts
), counts AS (
    SELECT m.id_salon, m.month_start, m.band,
           count(*) FILTER (b.month_start = m.month_start) AS sale_count,
           count(*) FILTER (b.month_start < m.month_start) AS earlier_count,
           (count(*) FILTER (b.month_start = m.month_start AND b.band = m.band) + 0.5)
               / (sale_count + 5.5) AS p,
           (count(*) FILTER (b.month_start < m.month_start AND b.band = m.band) + 0.5)
               / (earlier_count + 5.5) AS q
    FROM (
        SELECT *, unnest(range(11)) AS band FROM (SELECT DISTINCT id_salon, month_start FROM banded)
    ) m
    JOIN banded b USING (id_salon)
    GROUP BY m.id_salon, m.month_start, m.band
)
SELECT id_salon, month_start, sale_count, earlier_count, sum((p - q) * ln(p / q)) AS drift
FROM counts
WHERE sale_count >= 30 AND earlier_count >= 30
GROUP BY ALL
