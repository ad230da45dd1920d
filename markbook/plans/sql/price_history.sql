WITH rates AS (
    SELECT quote_currency AS currency, rate_date, max(fx_rate) AS fx_rate
    FROM fx_rates GROUP BY ALL
),
closes AS (SELECT * FROM daily_prices WHERE close_price IS NOT NULL),
eur AS (
    SELECT c.ticker, c.trade_date, r.fx_rate
    FROM closes c ASOF LEFT JOIN (SELECT * FROM rates WHERE currency = 'EUR') r ON r.rate_date <= c.trade_date
),
gbp AS (
    SELECT c.ticker, c.trade_date, r.fx_rate
    FROM closes c ASOF LEFT JOIN (SELECT * FROM rates WHERE currency = 'GBP') r ON r.rate_date <= c.trade_date
)
SELECT c.ticker, c.trade_date, c.asset_class, c.primary_exchange_name, c.open_price, c.high_price, c.low_price,
       c.close_price AS close_price_usd,
       CAST(e.fx_rate AS DECIMAL(38, 10)) AS usd_eur_rate,
       CAST(round(CAST(c.close_price AS DECIMAL(38, 6)) * CAST(e.fx_rate AS DECIMAL(38, 10)), 4) AS DECIMAL(38, 4)) AS close_price_eur,
       CAST(g.fx_rate AS DECIMAL(38, 10)) AS usd_gbp_rate,
       CAST(round(CAST(c.close_price AS DECIMAL(38, 6)) * CAST(g.fx_rate AS DECIMAL(38, 10)), 4) AS DECIMAL(38, 4)) AS close_price_gbp,
       c.volume
FROM closes c
JOIN eur e USING (ticker, trade_date)
JOIN gbp g USING (ticker, trade_date)
