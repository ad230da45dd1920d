WITH prev AS (
    SELECT instrument, calendar_date, close_price_usd,
           lag(close_price_usd) OVER (PARTITION BY instrument ORDER BY calendar_date) AS previous_close
    FROM filled_prices
),
moves AS (
    SELECT *, CASE WHEN close_price_usd IS NULL OR previous_close IS NULL THEN NULL
                   WHEN previous_close = 0 THEN 0.0
                   ELSE CAST(close_price_usd AS DOUBLE) / CAST(previous_close AS DOUBLE) END - 1 AS relative_move
    FROM prev
)
SELECT instrument, calendar_date, close_price_usd, previous_close, relative_move
FROM moves WHERE abs(relative_move) > 0.4
