WITH trade_files AS (
    SELECT file_name, max(file_bytes) AS file_bytes, max(file_modified_at) AS file_modified_at,
           CAST(count(*) FILTER (WHERE line_no >= 1) AS BIGINT) AS line_count
    FROM trade_file_lines
    WHERE regexp_matches(regexp_extract(file_name, '([^/]*)$', 1), '^trades_.*\.csv$')
    GROUP BY file_name
)
SELECT file_name, file_bytes, file_modified_at, line_count,
       CAST(row_number() OVER (ORDER BY file_name) AS BIGINT) AS file_order
FROM trade_files
