WITH ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY book, position_date) AS open_positions,
           row_number() OVER (
               PARTITION BY book, position_date
               ORDER BY share_of_book DESC NULLS LAST, instrument ASC NULLS FIRST,
                        trader ASC NULLS FIRST, currency ASC NULLS FIRST
           ) AS rn
    FROM position_exposure
)
SELECT book, position_date, open_positions,
       CASE WHEN share_of_book IS NOT NULL THEN instrument END AS top_instrument,
       CASE WHEN share_of_book IS NOT NULL THEN trader END AS top_trader,
       CASE WHEN share_of_book IS NOT NULL THEN currency END AS top_currency,
       share_of_book AS top_share
FROM ranked
WHERE rn = 1
