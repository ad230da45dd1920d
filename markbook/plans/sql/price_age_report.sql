SELECT f.instrument, f.last_price_date,
       any_value(f.close_price_usd) AS close_price_usd,
       count(*) AS stale_days,
       min(f.calendar_date) AS first_stale_day,
       max(f.calendar_date) AS last_stale_day,
       max(f.price_age_days) AS max_age_days,
       CAST(sum((SELECT count(*) FROM daily_positions p
                 WHERE p.instrument = f.instrument AND p.position_date = f.calendar_date AND p.shares_held <> 0)) AS BIGINT) AS position_days
FROM filled_prices f
WHERE f.price_age_days > 5
GROUP BY f.instrument, f.last_price_date
