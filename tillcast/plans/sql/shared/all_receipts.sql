-- Every receipt, with its times as plain UTC timestamps.
SELECT id_salon, make_timestamp(epoch_us(create_date)) AS create_date, total,
       make_timestamp(epoch_us(received_at)) AS received_at
FROM salon_receipts
