-- The usable model releases.
SELECT * REPLACE (make_timestamp(epoch_us(released_at)) AS released_at)
FROM model_releases
WHERE len(weekday_factors) = 7
  AND len([n FOR n IN weekday_factors || [month_base, month_slope, week_base, week_slope] IF isfinite(n)]) = 11
