WITH days AS (
    SELECT date_day, currency
    FROM trading_calendar, (VALUES ('EUR'), ('GBP')) v(currency)
    WHERE is_trading_day
),
rates AS (
    SELECT quote_currency AS currency, rate_date, max(fx_rate) AS fx_rate
    FROM fx_rates GROUP BY ALL
)
SELECT d.date_day, d.currency, r.rate_date, CAST(r.fx_rate AS DECIMAL(38, 10)) AS fx_rate
FROM days d ASOF LEFT JOIN rates r ON r.currency = d.currency AND r.rate_date <= d.date_day
