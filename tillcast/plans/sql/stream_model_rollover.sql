SELECT id_salon, sale_date, total, release_id,
       coalesce(month_base + month_slope * total * weekday_factors[isodow(sale_date)], 25 * total)
           AS revenue_month,
       coalesce(week_base + week_slope * total * weekday_factors[isodow(sale_date)], 6 * total)
           AS revenue_week
FROM (
    SELECT id_salon, sale_date, sum(total) AS total, max(received_at) AS received_at
    FROM receipts
    GROUP BY ALL
)
LEFT JOIN releases ON released_at <= received_at
QUALIFY row_number() OVER (PARTITION BY id_salon, sale_date ORDER BY released_at DESC, release_id DESC) = 1
