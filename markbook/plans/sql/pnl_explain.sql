WITH paired AS (
    SELECT *,
           CAST(lag(shares_held) OVER position AS DECIMAL(38, 0)) AS old_shares,
           lag(close_price_usd) OVER position AS old_close,
           lag(usd_fx_rate) OVER position AS old_rate
    FROM marked_positions
    WINDOW position AS (PARTITION BY book, trader, instrument, currency ORDER BY position_date)
),
effects AS (
    SELECT book, currency, position_date, pnl,
           old_shares * CAST(CAST(close_price_usd - old_close AS DECIMAL(38, 6)) * CAST(old_rate AS DECIMAL(38, 10)) AS DECIMAL(38, 16)) AS price_effect,
           old_shares * CAST(CAST(close_price_usd AS DECIMAL(38, 6)) * CAST(usd_fx_rate - old_rate AS DECIMAL(38, 10)) AS DECIMAL(38, 16)) AS fx_effect,
           CAST(traded_quantity AS DECIMAL(38, 0)) * CAST(close_price AS DECIMAL(38, 16)) + cash_flow AS trading_effect
    FROM paired
),
sums AS (
    SELECT book, currency, position_date,
           coalesce(sum(price_effect), 0) AS price_effect, coalesce(sum(fx_effect), 0) AS fx_effect,
           coalesce(sum(trading_effect), 0) AS trading_effect, coalesce(sum(pnl), 0) AS pnl
    FROM effects GROUP BY ALL
),
changes AS (
    SELECT *, pnl - coalesce(lag(pnl) OVER (PARTITION BY book, currency ORDER BY position_date), 0) AS pnl_change FROM sums
)
SELECT book, currency, position_date,
       CAST(round(price_effect, 2) AS DECIMAL(38, 2)) AS price_effect,
       CAST(round(fx_effect, 2) AS DECIMAL(38, 2)) AS fx_effect,
       CAST(round(trading_effect, 2) AS DECIMAL(38, 2)) AS trading_effect,
       CAST(round(pnl_change - price_effect - fx_effect - trading_effect, 2) AS DECIMAL(38, 2)) AS other_effect,
       CAST(round(pnl_change, 2) AS DECIMAL(38, 2)) AS pnl_change
FROM changes
