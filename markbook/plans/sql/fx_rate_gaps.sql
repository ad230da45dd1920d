SELECT currency, rate_date,
       min(date_day) AS first_stale_day,
       max(date_day) AS last_stale_day,
       count(*) AS stale_trading_days
FROM fx_asof_daily
WHERE rate_date IS NULL OR date_day > rate_date
GROUP BY currency, rate_date
HAVING count(*) > 2
