SELECT event_id, id_salon, create_date, amount::DOUBLE AS total,
       format('{{"Id_salon":"{}","create_date":"{}","total":{}}}', id_salon, create_date, amount::VARCHAR)
           AS payload
FROM (
    SELECT event_id, printf('salon_%03d', user_id) AS id_salon,
           strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S') AS create_date,
           value::VARCHAR::DECIMAL(18, 2) AS amount
    FROM events
    WHERE user_id >= 0 AND ts IS NOT NULL AND isfinite(value) AND abs(value) < 1e16
)
