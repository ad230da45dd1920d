WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY version DESC NULLS LAST) AS rn
    FROM trade_versions
)
SELECT
    trade_id,
    version AS current_version,
    book, trader, instrument, side, quantity,
    CAST(CASE WHEN side = 'SELL' THEN -quantity ELSE quantity END AS DECIMAL(18, 0)) AS signed_quantity,
    price, currency, trade_date, booked_at_utc,
    CAST(-(CASE WHEN side = 'SELL' THEN -quantity ELSE quantity END)::DECIMAL(38, 0) * price::DECIMAL(38, 6)
         AS DECIMAL(38, 6)) AS cash_flow
FROM ranked
WHERE rn = 1 AND status IS NOT NULL AND status <> 'CANCEL'
