WITH open_rows AS (SELECT * FROM pnl_fact WHERE shares_held <> 0),
shared AS (
    SELECT *,
        CAST(market_value * 1000000 AS HUGEINT) AS mv_units,
        CAST(sum(market_value) OVER (PARTITION BY book, position_date) * 1000000 AS HUGEINT) AS book_units
    FROM open_rows
)
SELECT s.book, s.trader, s.instrument, sec.asset_class, s.currency, s.position_date, s.shares_held,
       CAST(round(s.market_value, 2) AS DECIMAL(38, 2)) AS market_value,
       CASE WHEN s.mv_units IS NULL THEN NULL
            WHEN s.book_units = 0 THEN CAST(0 AS DECIMAL(38, 4))
            ELSE CAST(sign(s.mv_units) * sign(s.book_units)
                      * ((2 * abs(s.mv_units) * 10000 + abs(s.book_units)) // (2 * abs(s.book_units)))
                      AS DECIMAL(34, 0)) * CAST(0.0001 AS DECIMAL(4, 4)) END AS share_of_book,
       s.price_age_days
FROM shared s LEFT JOIN securities sec ON sec.ticker = s.instrument
