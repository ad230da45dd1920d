SELECT base_currency_id AS base_currency,
       quote_currency_id AS quote_currency,
       quote_currency_name,
       date AS rate_date,
       CAST(value AS DECIMAL(38, 10)) AS fx_rate,
       json_extract_string(provenance, '$.source') AS rate_source,
       json_extract_string(provenance, '$.rate_type') AS rate_type
FROM fx_series
WHERE base_currency_id = 'USD'
  AND quote_currency_id IN ('EUR', 'GBP')
  AND date >= DATE '2023-01-02' - INTERVAL 10 DAY
