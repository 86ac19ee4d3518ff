SELECT written_at::DATE AS written_on, count(*) AS checked_count,
       count(*) FILTER (revenue_month BETWEEN 20 * known AND 30 * known
                    AND revenue_week BETWEEN 5 * known AND 7 * known) AS suspect_count,
       suspect_count / checked_count AS suspect_share
FROM (
    SELECT *, (
               SELECT sum(total)
               FROM receipts r
               WHERE r.id_salon = f.id_salon AND r.create_date = f.create_date AND r.received_at <= f.written_at
           ) AS known
    FROM usable_log f
)
WHERE known >= 0.01
GROUP BY written_on
