SELECT trade_id, trade_date, (SELECT max(date_day) FROM trading_calendar) AS last_market_day
FROM live_trades
WHERE trade_date > (SELECT max(date_day) FROM trading_calendar)
