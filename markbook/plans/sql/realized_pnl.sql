WITH numbered AS (
    SELECT t.*, signed_quantity > 0 AS bought, CAST(abs(signed_quantity) AS DECIMAL(38, 0)) AS shares,
           sum(abs(signed_quantity)) OVER (
               PARTITION BY book, trader, instrument, currency, signed_quantity > 0
               ORDER BY trade_date, booked_at_utc NULLS LAST, trade_id NULLS LAST ROWS UNBOUNDED PRECEDING
           ) AS last_share
    FROM live_trades t
    WHERE book IS NOT NULL AND trader IS NOT NULL AND instrument IS NOT NULL AND currency IS NOT NULL AND signed_quantity <> 0
      AND trade_date IN (SELECT date_day FROM trading_calendar WHERE is_trading_day)
),
ranges AS (
    SELECT *, last_share - shares AS start,
           coalesce((SELECT max(o.last_share) FROM numbered o
                     WHERE (o.book, o.trader, o.instrument, o.currency) = (n.book, n.trader, n.instrument, n.currency) AND o.bought <> n.bought), 0) AS others
    FROM numbered n
),
newest AS (
    SELECT book, trader, instrument, currency, close_price FROM marked_positions
    QUALIFY row_number() OVER (PARTITION BY book, trader, instrument, currency ORDER BY position_date DESC) = 1
),
pairs AS (
    SELECT b.book, b.trader, b.instrument, b.currency, b.trade_id AS buy_trade_id, b.trade_date AS buy_date, s.trade_id AS sell_trade_id, s.trade_date AS sell_date,
           least(b.last_share, s.last_share) - greatest(b.start, s.start) AS quantity, b.price AS buy_price, s.price AS sell_price, NULL AS close_price, true AS paired
    FROM ranges b JOIN ranges s
      ON (b.book, b.trader, b.instrument, b.currency) = (s.book, s.trader, s.instrument, s.currency) AND b.bought AND NOT s.bought
     AND b.start < s.last_share AND s.start < b.last_share
    UNION ALL
    SELECT r.book, r.trader, r.instrument, r.currency, CASE WHEN bought THEN trade_id END, CASE WHEN bought THEN trade_date END,
           CASE WHEN NOT bought THEN trade_id END, CASE WHEN NOT bought THEN trade_date END,
           last_share - greatest(start, others), CASE WHEN bought THEN price END, CASE WHEN NOT bought THEN price END, n.close_price, false
    FROM ranges r LEFT JOIN newest n ON (r.book, r.trader, r.instrument, r.currency) = (n.book, n.trader, n.instrument, n.currency)
    WHERE last_share > others
)
SELECT book, trader, instrument, currency, buy_trade_id, buy_date, sell_trade_id, sell_date,
       CAST(quantity AS DECIMAL(38, 0)) AS quantity, CAST(buy_price AS DECIMAL(18, 6)) AS buy_price, CAST(sell_price AS DECIMAL(18, 6)) AS sell_price,
       CASE WHEN paired THEN CAST(CAST(quantity AS DECIMAL(18, 0)) * CAST(sell_price - buy_price AS DECIMAL(20, 6)) AS DECIMAL(38, 6)) END AS realized_pnl,
       CASE WHEN NOT paired THEN CAST(CAST(quantity AS DECIMAL(12, 0)) * CAST(
           coalesce(CAST(sell_price AS DECIMAL(26, 16)), CASE WHEN sell_date IS NULL THEN CAST(close_price AS DECIMAL(26, 16)) END)
           - coalesce(CAST(buy_price AS DECIMAL(26, 16)), CASE WHEN buy_date IS NULL THEN CAST(close_price AS DECIMAL(26, 16)) END) AS DECIMAL(26, 16)) AS DECIMAL(38, 16)) END AS unrealized_pnl
FROM pairs
