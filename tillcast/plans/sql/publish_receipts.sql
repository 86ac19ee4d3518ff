SELECT format('{{"Id_salon":{},"create_date":"{}","total":{}}}', to_json(id_salon), sent_at, amount::VARCHAR)
           AS payload,
       id_salon, sent_at AS create_date, amount::DOUBLE AS total
FROM (
    SELECT id_salon, strftime(create_date, '%Y-%m-%d %H:%M:%S') AS sent_at,
           total::VARCHAR::DECIMAL(18, 2) AS amount
    FROM receipts
)
