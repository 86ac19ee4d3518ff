SELECT id_salon, sale_date, count(*) AS sale_count, sum(total) AS total,
       CASE WHEN bool_and(archived) THEN 'kept' WHEN bool_or(archived) THEN 'updated' ELSE 'inserted' END
           AS merge_action
FROM (
    SELECT id_salon, sale_date, total, true AS archived FROM receipts
    UNION ALL
    SELECT id_salon, sale_date, total, false FROM sales
)
GROUP BY ALL
