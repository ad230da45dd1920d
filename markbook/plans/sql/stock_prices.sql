SELECT ticker, asset_class, primary_exchange_code, primary_exchange_name, variable,
       date AS trade_date, CAST(value AS DECIMAL(38, 6)) AS value
FROM price_series
WHERE date >= DATE '2023-01-02'
