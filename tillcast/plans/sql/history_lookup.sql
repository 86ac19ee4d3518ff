SELECT 'salon' AS lookup, * FROM whole_log WHERE id_salon = 'salon_007'
UNION ALL
SELECT 'day', * FROM whole_log WHERE create_date::DATE = '2025-05-09'
UNION ALL
SELECT 'salon_week', * FROM whole_log
WHERE id_salon = 'salon_001' AND create_date >= '2025-05-22' AND create_date < '2025-05-29'
UNION ALL
SELECT 'all', * FROM whole_log
