WITH rates AS (
    SELECT quote_currency AS currency, rate_date, max(fx_rate) AS fx_rate
    FROM fx_rates GROUP BY ALL
),
joined AS (
    SELECT p.*, f.close_price_usd, f.last_price_date, f.price_age_days
    FROM daily_positions p
    JOIN filled_prices f ON f.instrument = p.instrument AND f.calendar_date = p.position_date
),
rated AS (
    SELECT j.*, CASE WHEN j.currency = 'USD' THEN CAST(1 AS DECIMAL(38, 10)) ELSE r.fx_rate END AS usd_fx_rate
    FROM joined j ASOF LEFT JOIN rates r ON r.currency = j.currency AND r.rate_date <= j.position_date
),
valued AS (
    SELECT *,
        CAST(close_price_usd AS DECIMAL(38, 6)) * CAST(usd_fx_rate AS DECIMAL(38, 10)) AS close_price,
        sum(cash_flow) OVER (PARTITION BY book, trader, instrument, currency ORDER BY position_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_cash
    FROM rated
)
SELECT book, trader, instrument, currency, position_date, action, traded_quantity, cash_flow, shares_held,
       close_price_usd, last_price_date, price_age_days, usd_fx_rate,
       CAST(close_price AS DECIMAL(38, 16)) AS close_price,
       CAST(CAST(shares_held AS DECIMAL(38, 0)) * CAST(close_price AS DECIMAL(38, 16)) AS DECIMAL(38, 16)) AS market_value,
       CAST(cumulative_cash AS DECIMAL(38, 6)) AS cumulative_cash,
       CAST(CAST(shares_held AS DECIMAL(38, 0)) * CAST(close_price AS DECIMAL(38, 16)) + cumulative_cash AS DECIMAL(38, 16)) AS pnl
FROM valued
