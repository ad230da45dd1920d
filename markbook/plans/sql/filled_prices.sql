WITH instruments AS (SELECT DISTINCT instrument FROM live_trades),
days AS (SELECT date_day FROM trading_calendar WHERE is_trading_day),
grid AS (
    SELECT i.instrument, d.date_day AS calendar_date, p.close_price
    FROM instruments i CROSS JOIN days d
    LEFT JOIN daily_prices p ON p.ticker = i.instrument AND p.trade_date = d.date_day AND p.close_price IS NOT NULL
),
grouped AS (
    SELECT *, count(close_price) OVER (PARTITION BY instrument ORDER BY calendar_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM grid
),
filled AS (
    SELECT *,
        first_value(close_price) OVER (PARTITION BY instrument, grp ORDER BY calendar_date) AS close_price_usd,
        CASE WHEN grp > 0 THEN first_value(calendar_date) OVER (PARTITION BY instrument, grp ORDER BY calendar_date) END AS last_price_date
    FROM grouped
)
SELECT instrument, calendar_date, close_price IS NOT NULL AS has_own_price,
       CAST(close_price_usd AS DECIMAL(38, 6)) AS close_price_usd,
       last_price_date,
       CAST(calendar_date - last_price_date AS INTEGER) AS price_age_days
FROM filled
