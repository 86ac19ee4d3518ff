SELECT 'good' AS scenario, id_salon, sale_date, revenue AS total, 'model' AS scored_by,
       25 * revenue AS revenue_month, 6 * revenue AS revenue_week
FROM daily
UNION ALL
SELECT unnest(['missing', 'damaged']), id_salon, sale_date, revenue, 'placeholder',
       revenue * (20 + 10 * (('0x' || md5('42|month|' || key)[:8])::BIGINT / 2 ** 32)),
       revenue * (5 + 2 * (('0x' || md5('42|week|' || key)[:8])::BIGINT / 2 ** 32))
FROM (SELECT *, id_salon || '|' || sale_date || ' 00:00:00' AS key FROM daily)
