WITH per_day AS (
    SELECT trade_date,
           count(*) AS received,
           count(*) FILTER (WHERE close_price IS NULL) AS missing,
           count(*) FILTER (WHERE close_price IS NULL AND volume IS NOT NULL) AS volume_only
    FROM daily_prices GROUP BY trade_date
)
SELECT trade_date,
       CAST(received AS BIGINT) AS tickers_received,
       CAST(missing AS BIGINT) AS tickers_missing_close,
       CAST(volume_only AS BIGINT) AS tickers_volume_only,
       CAST(missing AS DOUBLE) / received AS share_missing_close,
       CAST(received - lag(received) OVER (ORDER BY trade_date) AS BIGINT) AS tickers_received_change,
       trade_date = max(trade_date) OVER () AS is_latest_day
FROM per_day
