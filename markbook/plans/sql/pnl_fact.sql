SELECT book, trader, instrument, currency, position_date, action, traded_quantity, shares_held,
       CAST(round(cash_flow, 6) AS DECIMAL(38, 6)) AS cash_flow,
       CAST(round(close_price_usd, 6) AS DECIMAL(38, 6)) AS close_price_usd,
       CAST(round(usd_fx_rate, 10) AS DECIMAL(38, 10)) AS usd_fx_rate,
       CAST(round(close_price, 6) AS DECIMAL(38, 6)) AS close_price,
       last_price_date, price_age_days,
       CAST(round(market_value, 6) AS DECIMAL(38, 6)) AS market_value,
       CAST(round(cumulative_cash, 6) AS DECIMAL(38, 6)) AS cumulative_cash,
       CAST(round(pnl, 6) AS DECIMAL(38, 6)) AS pnl
FROM marked_positions
