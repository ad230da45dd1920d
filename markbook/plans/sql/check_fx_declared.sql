WITH rules AS (
    SELECT 'unique_quote_currency_rate_date' AS check_name, 'block' AS severity,
           (SELECT count(*) FROM (SELECT 1 FROM fx_rates GROUP BY quote_currency, rate_date HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null_fx_rate', 'block', (SELECT count(*) FROM fx_rates WHERE fx_rate IS NULL)
)
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'block' THEN 'fail' ELSE 'warn' END AS status
FROM rules
