-- The sum per salon and timestamp over all sale messages, null unless it is finite.
SELECT id_salon, create_date, strftime(create_date, '%Y-%m-%d') AS date_predict,
       CASE WHEN isfinite(sum(total)) THEN sum(total) END AS total
FROM decoded_sales
GROUP BY id_salon, create_date
