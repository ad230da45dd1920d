WITH rules AS (
    SELECT 'unique_trade_date' AS check_name, 'block' AS severity,
           (SELECT count(*) FROM (SELECT 1 FROM feed_completeness GROUP BY trade_date HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null_trade_date', 'block', (SELECT count(*) FROM feed_completeness WHERE trade_date IS NULL)
    UNION ALL SELECT 'latest_missing_close_warn', 'warn',
        (SELECT count(*) FROM feed_completeness WHERE is_latest_day AND NOT (share_missing_close <= 0.01))
    UNION ALL SELECT 'latest_missing_close_block', 'block',
        (SELECT count(*) FROM feed_completeness WHERE is_latest_day AND NOT (share_missing_close <= 0.2))
)
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'block' THEN 'fail' ELSE 'warn' END AS status
FROM rules
