SELECT t.book, t.trader, t.instrument, t.currency, t.trade_date AS position_date, t.trade_id, t.current_version AS version,
       t.signed_quantity, t.cash_flow, v.times_loaded, v._source_file, v._source_row_number, v._load_run_id, v._loaded_at
FROM live_trades t
JOIN trade_versions v ON v.trade_id IS NOT DISTINCT FROM t.trade_id AND v.version IS NOT DISTINCT FROM t.current_version
WHERE t.book IS NOT NULL AND t.trader IS NOT NULL AND t.instrument IS NOT NULL AND t.currency IS NOT NULL
  AND t.trade_date IN (SELECT date_day FROM trading_calendar WHERE is_trading_day)
