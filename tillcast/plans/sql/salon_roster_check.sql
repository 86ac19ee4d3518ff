WITH unlisted AS (
    SELECT id_salon, count(*) AS receipt_count
    FROM all_receipts
    WHERE id_salon IS NOT NULL AND id_salon NOT IN (SELECT id_salon FROM salons)
    GROUP BY id_salon
)
SELECT u.id_salon, CASE WHEN s.id_salon IS NULL THEN 'unknown' ELSE 'misspelt' END AS finding,
       s.id_salon AS suggested_id, receipt_count
FROM unlisted u
LEFT JOIN salons s
  ON s.id_salon = translate(trim(u.id_salon, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
UNION ALL
SELECT id_salon, 'silent', NULL, 0
FROM salons ANTI JOIN all_receipts USING (id_salon)
UNION ALL
SELECT id_salon, 'outside_dates', NULL, count(*)
FROM salons JOIN all_receipts USING (id_salon)
WHERE create_date::DATE < opened_on OR create_date::DATE > closed_on
GROUP BY id_salon
