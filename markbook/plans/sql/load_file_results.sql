SELECT run_id, status AS run_status, r.file, r.status, r.rows_parsed, r.rows_loaded, r.errors_seen, r.first_error
FROM (SELECT run_id, status, unnest(copy_results) AS r FROM load_runs)
