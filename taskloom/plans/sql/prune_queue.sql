WITH judged AS (
    SELECT q.*, t.id IS NULL AS is_orphan, t.id IS NOT NULL AND t.state IS NULL AS is_live
    FROM task_queue q
    LEFT JOIN tasks t ON t.tenant = q.tenant AND t.id = q.task_id
        AND t.created_at = q.task_created_at
)
SELECT tenant,
    count(*) FILTER (is_live) AS n_live,
    count(*) FILTER (is_running AND NOT is_live) AS n_held,
    count(*) FILTER (NOT is_running AND NOT is_live AND NOT is_orphan) AS n_removed_ended,
    count(*) FILTER (NOT is_running AND is_orphan) AS n_removed_orphan,
    min(queued_at) FILTER (is_live OR is_running) AS oldest_kept_at
FROM judged GROUP BY ALL
