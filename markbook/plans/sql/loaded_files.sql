SELECT _source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT _load_run_id) AS BIGINT) AS runs,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
       max(_source_file_modified_at) AS file_modified_at
FROM raw_trades GROUP BY _source_file
