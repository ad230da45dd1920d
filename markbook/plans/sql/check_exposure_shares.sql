SELECT book, position_date, CAST(sum(share_of_book) AS DECIMAL(38, 4)) AS total_share
FROM position_exposure
GROUP BY book, position_date
HAVING abs(sum(share_of_book) - 1) > 0.001
