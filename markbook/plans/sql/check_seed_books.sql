WITH rules AS (
    SELECT 'unique_book' AS check_name, 'block' AS severity,
           (SELECT count(*) FROM (SELECT book FROM books GROUP BY book HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null_book', 'block', (SELECT count(*) FROM books WHERE book IS NULL)
    UNION ALL SELECT 'not_null_base_currency', 'block', (SELECT count(*) FROM books WHERE base_currency IS NULL)
    UNION ALL SELECT 'accepted_base_currency', 'block',
           (SELECT count(*) FROM books WHERE base_currency IS NOT NULL AND base_currency NOT IN ('USD', 'EUR', 'GBP'))
)
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'block' THEN 'fail' ELSE 'warn' END AS status
FROM rules
