SELECT difference,
       CASE WHEN age_days <= 5 THEN '0-5 days' WHEN age_days <= 10 THEN '6-10 days'
            WHEN age_days <= 30 THEN '11-30 days' ELSE 'over 30 days' END AS age_bucket,
       CAST(count(*) AS BIGINT) AS ticker_days,
       CAST(count(DISTINCT trade_date) AS BIGINT) AS trade_dates,
       CAST(max(age_days) AS INTEGER) AS oldest_age_days
FROM price_restatements
GROUP BY ALL
ORDER BY difference, age_bucket
