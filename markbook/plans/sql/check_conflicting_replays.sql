SELECT trade_id, version,
       CAST(count(DISTINCT struct_pack(status, book, trader, instrument, side, quantity, price, currency, trade_date, booked_at)) AS BIGINT) AS distinct_contents,
       list_sort(list(DISTINCT _source_file)) AS files
FROM raw_trades
GROUP BY trade_id, version
HAVING count(DISTINCT struct_pack(status, book, trader, instrument, side, quantity, price, currency, trade_date, booked_at)) > 1
