WITH seq AS (
    SELECT trade_id, version, status,
           lag(status) OVER (PARTITION BY trade_id ORDER BY version ASC NULLS LAST) AS previous_status
    FROM trade_versions
)
SELECT trade_id, version, status, previous_status
FROM seq
WHERE (version = 1 AND status <> 'NEW')
   OR (version > 1 AND status NOT IN ('AMEND', 'CANCEL'))
   OR previous_status = 'CANCEL'
