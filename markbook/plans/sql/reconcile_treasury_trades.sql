WITH last AS (SELECT max(date_day) AS d FROM trading_calendar),
trades AS (
    SELECT currency, CAST(sum(cash_flow) AS DECIMAL(38, 6)) AS cash_from_trades
    FROM live_trades WHERE trade_date <= (SELECT d FROM last) GROUP BY currency
),
treasury AS (
    SELECT currency, cash_balance FROM cash_balance WHERE position_date = (SELECT d FROM last)
)
SELECT coalesce(a.currency, b.currency) AS currency, a.cash_from_trades, b.cash_balance
FROM trades a FULL OUTER JOIN treasury b ON a.currency IS NOT DISTINCT FROM b.currency
WHERE abs(coalesce(a.cash_from_trades, 0) - coalesce(b.cash_balance, 0)) > 0.01
