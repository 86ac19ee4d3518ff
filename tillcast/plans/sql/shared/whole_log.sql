-- Every row of the forecast history, with its times as plain UTC timestamps.
SELECT batch_id, make_timestamp(epoch_us(written_at)) AS written_at, id_salon,
       make_timestamp(epoch_us(create_date)) AS create_date, date_predict, revenue_month, revenue_week
FROM forecast_log
