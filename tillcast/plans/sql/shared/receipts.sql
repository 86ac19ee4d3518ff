-- The usable receipts.
SELECT *, create_date::DATE AS sale_date
FROM all_receipts
WHERE id_salon IS NOT NULL AND create_date IS NOT NULL AND isfinite(total) AND abs(total) < 1e16
