WITH daily AS (
    SELECT currency, position_date, sum(cash_flow) AS cash_flow FROM pnl_fact GROUP BY ALL
)
SELECT currency, position_date,
       CAST(round(cash_flow, 2) AS DECIMAL(38, 2)) AS cash_flow,
       CAST(round(sum(cash_flow) OVER (PARTITION BY currency ORDER BY position_date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DECIMAL(38, 2)) AS cash_balance
FROM daily
