-- Each record of the output topic that has all four fields, once.
SELECT DISTINCT * EXCLUDE (is_object)
FROM deliveries
WHERE id_salon IS NOT NULL AND date_predict IS NOT NULL
  AND revenue_month IS NOT NULL AND revenue_week IS NOT NULL
