SELECT id_salon, create_date, sale_date::VARCHAR AS date_predict, sum(total) AS total,
       sum(total) * (20 + 10 * (('0x' || md5('42|month|' || key)[:8])::BIGINT / 2 ** 32)) AS revenue_month,
       sum(total) * (5 + 2 * (('0x' || md5('42|week|' || key)[:8])::BIGINT / 2 ** 32)) AS revenue_week
FROM (SELECT *, id_salon || '|' || strftime(create_date, '%Y-%m-%d %H:%M:%S') AS key FROM receipts)
GROUP BY id_salon, create_date, sale_date, key
