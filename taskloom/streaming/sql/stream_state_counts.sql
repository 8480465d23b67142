WITH latest AS (
    FROM ({{log_entries}})
    QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY entry_no DESC) = 1
)
SELECT tenant,
    CASE WHEN operation = 'D' THEN 'removed' WHEN state IS NULL THEN 'live'
         WHEN state IN ('deleted', 'failed', 'done') THEN state ELSE 'other' END AS status,
    count(*) AS n_tasks
FROM latest GROUP BY ALL
