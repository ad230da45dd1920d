WITH finance AS (
    SELECT currency, position_date, CAST(sum(cumulative_cash) AS DECIMAL(38, 2)) AS cumulative_cash
    FROM book_pnl GROUP BY currency, position_date
)
SELECT coalesce(f.currency, t.currency) AS currency,
       coalesce(f.position_date, t.position_date) AS position_date,
       f.cumulative_cash, t.cash_balance
FROM finance f FULL OUTER JOIN cash_balance t
  ON f.currency IS NOT DISTINCT FROM t.currency AND f.position_date = t.position_date
WHERE abs(coalesce(f.cumulative_cash, 0) - coalesce(t.cash_balance, 0)) > 0.02
