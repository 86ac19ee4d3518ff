WITH keys AS (
    SELECT 'instant' AS grain, sale_date, min(broker_time)::DATE AS arrived
    FROM sales
    GROUP BY id_salon, sale_date, create_date
    UNION ALL
    SELECT 'day', sale_date, min(broker_time)::DATE
    FROM sales
    GROUP BY id_salon, sale_date
)
SELECT grain, arrival_date, count(*) FILTER (arrived = arrival_date) AS new_keys,
       count(*) AS keys_held, count(*) FILTER (arrival_date < sale_date + 8) AS keys_open
FROM (SELECT DISTINCT grain, arrived AS arrival_date FROM keys)
JOIN keys USING (grain)
WHERE arrived <= arrival_date
GROUP BY ALL
