WITH typed AS (
    SELECT
        nullif(trim(trade_id, ' '), '') AS trade_id,
        CAST(try_cast(nullif(trim(version, ' '), '') AS DECIMAL(38, 0)) AS BIGINT) AS version,
        upper(nullif(trim(status, ' '), '')) AS status,
        nullif(trim(book, ' '), '') AS book,
        nullif(trim(trader, ' '), '') AS trader,
        upper(nullif(trim(instrument, ' '), '')) AS instrument,
        upper(nullif(trim(side, ' '), '')) AS side,
        try_cast(nullif(trim(quantity, ' '), '') AS DECIMAL(18, 0)) AS quantity,
        try_cast(nullif(trim(price, ' '), '') AS DECIMAL(18, 6)) AS price,
        upper(nullif(trim(currency, ' '), '')) AS currency,
        CASE WHEN regexp_full_match(trim(trade_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(trim(trade_date, ' ') AS DATE) END AS trade_date,
        CASE WHEN regexp_matches(trim(booked_at, ' '), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$')
             THEN try_cast(trim(booked_at, ' ') AS TIMESTAMPTZ)
             ELSE try_cast(trim(booked_at, ' ') || 'Z' AS TIMESTAMPTZ) END AT TIME ZONE 'UTC' AS booked_at_utc,
        _source_file, _source_row_number, _load_run_id, _loaded_at
    FROM raw_trades
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY trade_id, version
                           ORDER BY _loaded_at, _source_file, _source_row_number) AS arrival,
        count(*) OVER (PARTITION BY trade_id, version) AS times_loaded
    FROM typed
)
SELECT trade_id, version, status, book, trader, instrument, side, quantity, price, currency,
       trade_date, booked_at_utc, _source_file, _source_row_number, _load_run_id, _loaded_at,
       CAST(times_loaded AS BIGINT) AS times_loaded
FROM ranked
WHERE arrival = 1
