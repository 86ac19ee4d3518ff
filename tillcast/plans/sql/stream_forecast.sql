-- The placeholder's factors are drawn from the hash of seed, horizon, salon and time.
SELECT * EXCLUDE (time),
       total * (20 + 10 * (('0x' || md5(concat_ws('|', '42|month', id_salon, time))[:8])::BIGINT / 2 ** 32))
           AS revenue_month,
       total * (5 + 2 * (('0x' || md5(concat_ws('|', '42|week', id_salon, time))[:8])::BIGINT / 2 ** 32))
           AS revenue_week
FROM (SELECT *, create_date::VARCHAR AS time FROM streamed_totals)
