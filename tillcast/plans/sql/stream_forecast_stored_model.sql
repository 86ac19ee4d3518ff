SELECT t.*,
       month_base + month_slope * total * weekday_factors[isodow(create_date)] AS revenue_month,
       week_base + week_slope * total * weekday_factors[isodow(create_date)] AS revenue_week
FROM streamed_totals t
JOIN releases ON release_id = (SELECT max(release_id) FROM releases)
