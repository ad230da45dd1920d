WITH closes AS (
    SELECT max(position_date) AS position_date FROM pnl_fact GROUP BY date_trunc('month', position_date)
),
sums AS (
    SELECT CAST(date_trunc('month', position_date) AS DATE) AS month, book, currency, max(usd_fx_rate) AS rate,
           CAST(sum(pnl) AS DECIMAL(28, 6)) AS pnl, count(*) FILTER (WHERE shares_held <> 0 AND pnl IS NULL) AS unvalued
    FROM pnl_fact WHERE position_date IN (SELECT position_date FROM closes) GROUP BY ALL
),
whole AS (
    SELECT *, CAST(pnl * 1000000 AS HUGEINT) AS millionths, CAST(CAST(rate AS DECIMAL(18, 10)) * 10000000000 AS HUGEINT) AS divisor FROM sums
),
dollars AS (
    SELECT month, w.book, desk_name, unvalued,
           CASE WHEN divisor <> 0 THEN CAST(sign(millionths) * ((2000000 * abs(millionths) + divisor) // (2 * divisor)) AS DECIMAL(30, 0)) * 0.01 END AS pnl
    FROM whole w LEFT JOIN books_dimension b ON b.book = w.book
),
levels AS (
    SELECT month, 'book' AS level, book AS name, pnl, unvalued FROM dollars
    UNION ALL SELECT month, 'desk', desk_name, pnl, unvalued FROM dollars
    UNION ALL SELECT month, 'firm', 'all', pnl, unvalued FROM dollars
),
totals AS (
    SELECT month, level, name, CAST(coalesce(sum(pnl), 0) AS DECIMAL(38, 2)) AS pnl_to_date, CAST(sum(unvalued) AS BIGINT) AS unvalued_positions
    FROM levels GROUP BY ALL
)
SELECT month, level, name, pnl_to_date,
       CAST(pnl_to_date - coalesce((SELECT arg_max(o.pnl_to_date, o.month) FROM totals o
            WHERE o.level = t.level AND o.name IS NOT DISTINCT FROM t.name AND o.month < t.month), 0) AS DECIMAL(38, 2)) AS month_pnl,
       CAST(pnl_to_date - coalesce((SELECT arg_max(o.pnl_to_date, o.month) FROM totals o
            WHERE o.level = t.level AND o.name IS NOT DISTINCT FROM t.name AND year(o.month) < year(t.month)), 0) AS DECIMAL(38, 2)) AS year_pnl,
       unvalued_positions
FROM totals t
