SELECT * FROM book_pnl WHERE position_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
