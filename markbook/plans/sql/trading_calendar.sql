WITH priced AS (
    SELECT trade_date, count(*) AS n
    FROM daily_prices WHERE close_price IS NOT NULL GROUP BY trade_date
),
spine AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM (SELECT max(trade_date) AS last_day FROM priced) b,
         generate_series(DATE '2023-01-02', b.last_day, INTERVAL 1 DAY) g(d)
    WHERE b.last_day >= DATE '2023-01-02'
)
SELECT
    s.date_day,
    CAST(year(s.date_day) AS INTEGER) AS calendar_year,
    CAST(date_trunc('month', s.date_day) AS DATE) AS calendar_month,
    strftime(s.date_day, '%a') AS day_name,
    isodow(s.date_day) IN (6, 7) AS is_weekend,
    coalesce(p.n, 0) > 0 AS is_trading_day,
    CAST(coalesce(p.n, 0) AS BIGINT) AS tickers_priced
FROM spine s LEFT JOIN priced p ON p.trade_date = s.date_day
