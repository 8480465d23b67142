WITH judged AS (
    SELECT t.tenant, {{tier}} AS tier, q.task_id IS NOT NULL AS is_queued,
        coalesce(inactive_since < TIMESTAMPTZ '2023-10-01 00:00:00+00', false) AS is_expired
    FROM tasks t LEFT JOIN task_queue q
        ON q.tenant = t.tenant AND q.task_id = t.id AND q.task_created_at = t.created_at
)
SELECT tenant, tier, count(*) FILTER (is_expired AND NOT is_queued) AS n_detached,
    count(*) FILTER (is_expired AND is_queued) AS n_held, count(*) FILTER (NOT is_expired) AS n_kept
FROM judged GROUP BY ALL
