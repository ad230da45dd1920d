SELECT t.trade_id, t.book, t.currency, b.base_currency
FROM live_trades t JOIN books_dimension b ON b.book = t.book
WHERE t.currency <> b.base_currency
