WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn,
           min(trade_date) OVER (PARTITION BY ticker) AS first_price_date,
           max(trade_date) OVER (PARTITION BY ticker) AS last_price_date
    FROM daily_prices
)
SELECT ticker, asset_class, primary_exchange_name, first_price_date, last_price_date
FROM ranked WHERE rn = 1
