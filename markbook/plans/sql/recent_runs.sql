SELECT run_id, started_at, finished_at, status, files_found, files_uploaded, files_loaded, rows_loaded, error_message
FROM load_runs
ORDER BY started_at DESC, run_id ASC
LIMIT 10
