SELECT * FROM price_restatements WHERE age_days > 30
