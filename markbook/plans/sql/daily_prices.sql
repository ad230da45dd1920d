SELECT
    ticker,
    trade_date,
    max(asset_class) AS asset_class,
    max(primary_exchange_name) AS primary_exchange_name,
    CAST(max(CASE WHEN variable = 'pre-market_open' THEN value END) AS DECIMAL(38, 6)) AS open_price,
    CAST(max(CASE WHEN variable = 'all-day_high' THEN value END) AS DECIMAL(38, 6)) AS high_price,
    CAST(max(CASE WHEN variable = 'all-day_low' THEN value END) AS DECIMAL(38, 6)) AS low_price,
    CAST(max(CASE WHEN variable = 'post-market_close' THEN value END) AS DECIMAL(38, 6)) AS close_price,
    CAST(round(max(CASE WHEN variable = 'nasdaq_volume' THEN value END), 0) AS BIGINT) AS volume
FROM stock_prices
GROUP BY ticker, trade_date
