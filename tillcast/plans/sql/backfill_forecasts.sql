SELECT id_salon, sale_date::VARCHAR AS date_predict, revenue AS total, release_id,
       month_base + month_slope * revenue * weekday_factors[isodow(sale_date)] AS revenue_month,
       week_base + week_slope * revenue * weekday_factors[isodow(sale_date)] AS revenue_week
FROM daily
JOIN releases ON release_id = (SELECT max(release_id) FROM releases)
