WITH bounds AS (
    SELECT max(trade_date) AS last_day, max(trade_date) - INTERVAL 90 DAY AS first_day FROM daily_price_store
),
source AS (
    SELECT ticker, trade_date,
        CAST(max(CASE WHEN variable = 'pre-market_open' THEN value END) AS DECIMAL(38, 6)) AS open_price,
        CAST(max(CASE WHEN variable = 'all-day_high' THEN value END) AS DECIMAL(38, 6)) AS high_price,
        CAST(max(CASE WHEN variable = 'all-day_low' THEN value END) AS DECIMAL(38, 6)) AS low_price,
        CAST(max(CASE WHEN variable = 'post-market_close' THEN value END) AS DECIMAL(38, 6)) AS close_price,
        CAST(round(max(CASE WHEN variable = 'nasdaq_volume' THEN value END), 0) AS BIGINT) AS volume
    FROM stock_prices, bounds
    WHERE trade_date BETWEEN first_day AND last_day
    GROUP BY ticker, trade_date
),
stored AS (
    SELECT s.* FROM daily_price_store s, bounds WHERE s.trade_date >= bounds.first_day
),
matched AS (
    SELECT coalesce(s.ticker, t.ticker) AS ticker, coalesce(s.trade_date, t.trade_date) AS trade_date,
           CASE WHEN s.ticker IS NULL THEN 'missing_in_table' WHEN t.ticker IS NULL THEN 'missing_in_source' ELSE 'value_changed' END AS difference,
           s.open_price AS stored_open_price, t.open_price AS source_open_price,
           s.high_price AS stored_high_price, t.high_price AS source_high_price,
           s.low_price AS stored_low_price, t.low_price AS source_low_price,
           s.close_price AS stored_close_price, t.close_price AS source_close_price,
           s.volume AS stored_volume, t.volume AS source_volume
    FROM stored s FULL OUTER JOIN source t ON s.ticker = t.ticker AND s.trade_date = t.trade_date
)
SELECT ticker, trade_date, CAST((SELECT last_day FROM bounds) - trade_date AS INTEGER) AS age_days, difference,
       stored_open_price, source_open_price, stored_high_price, source_high_price, stored_low_price, source_low_price,
       stored_close_price, source_close_price, stored_volume, source_volume
FROM matched
WHERE stored_open_price IS DISTINCT FROM source_open_price
   OR stored_high_price IS DISTINCT FROM source_high_price
   OR stored_low_price IS DISTINCT FROM source_low_price
   OR stored_close_price IS DISTINCT FROM source_close_price
   OR stored_volume IS DISTINCT FROM source_volume
