WITH sums AS (
    SELECT book, currency, position_date,
           sum(market_value) AS market_value, sum(cumulative_cash) AS cumulative_cash, sum(pnl) AS pnl
    FROM pnl_fact GROUP BY ALL
),
changed AS (
    SELECT *, pnl - lag(pnl) OVER (PARTITION BY book ORDER BY position_date, currency) AS daily_pnl
    FROM sums
)
SELECT c.book, b.desk_name, c.currency, c.position_date,
       CAST(round(c.market_value, 2) AS DECIMAL(38, 2)) AS market_value,
       CAST(round(c.cumulative_cash, 2) AS DECIMAL(38, 2)) AS cumulative_cash,
       CAST(round(c.pnl, 2) AS DECIMAL(38, 2)) AS pnl,
       CAST(round(c.daily_pnl, 2) AS DECIMAL(38, 2)) AS daily_pnl
FROM changed c LEFT JOIN books_dimension b ON b.book = c.book
