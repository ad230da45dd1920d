WITH net AS (
    SELECT book, trader, instrument, currency, trade_date,
           sum(signed_quantity) AS qty, sum(cash_flow) AS cash
    FROM live_trades
    GROUP BY ALL
),
starts AS (
    SELECT book, trader, instrument, currency, min(trade_date) AS first_day
    FROM live_trades WHERE trade_date IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT s.book, s.trader, s.instrument, s.currency, c.date_day AS position_date
    FROM starts s JOIN trading_calendar c ON c.is_trading_day AND c.date_day >= s.first_day
),
joined AS (
    SELECT g.*, n.qty, n.cash
    FROM grid g LEFT JOIN net n
      ON n.book = g.book AND n.trader = g.trader AND n.instrument = g.instrument
     AND n.currency = g.currency AND n.trade_date = g.position_date
)
SELECT book, trader, instrument, currency, position_date,
       CASE WHEN qty > 0 THEN 'BUY' WHEN qty < 0 THEN 'SELL' WHEN qty = 0 THEN 'MIXED' ELSE 'HOLD' END AS action,
       CAST(coalesce(qty, 0) AS DECIMAL(38, 0)) AS traded_quantity,
       CAST(coalesce(cash, 0) AS DECIMAL(38, 6)) AS cash_flow,
       CAST(sum(coalesce(qty, 0)) OVER (PARTITION BY book, trader, instrument, currency ORDER BY position_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 0)) AS shares_held
FROM joined
