SELECT t.trade_id, t.trade_date, c.day_name
FROM live_trades t
LEFT JOIN trading_calendar c ON c.date_day = t.trade_date
WHERE t.trade_date <= (SELECT max(date_day) FROM trading_calendar)
  AND NOT coalesce(c.is_trading_day, false)
