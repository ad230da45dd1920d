WITH rules AS (
    SELECT 'unique_ticker_trade_date_variable' AS check_name, 'block' AS severity,
           (SELECT count(*) FROM (SELECT 1 FROM stock_prices GROUP BY ticker, trade_date, variable HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null_ticker', 'block', (SELECT count(*) FROM stock_prices WHERE ticker IS NULL)
    UNION ALL SELECT 'not_null_variable', 'block', (SELECT count(*) FROM stock_prices WHERE variable IS NULL)
    UNION ALL SELECT 'not_null_trade_date', 'block', (SELECT count(*) FROM stock_prices WHERE trade_date IS NULL)
    UNION ALL SELECT 'accepted_variable', 'warn', (SELECT count(*) FROM stock_prices WHERE variable IS NOT NULL AND variable NOT IN (
        'pre-market_open', 'all-day_high', 'all-day_low', 'post-market_close',
        'pre-market_open_adjusted', 'all-day_high_adjusted', 'all-day_low_adjusted', 'post-market_close_adjusted',
        'nasdaq_volume'))
)
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'block' THEN 'fail' ELSE 'warn' END AS status
FROM rules
