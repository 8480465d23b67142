WITH picks AS (
    FROM ({{backup_states}}) WHERE state = 'created'
    QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY id) <= 100
)
SELECT p.tenant, p.id AS task_id, p.created_at AS task_created_at,
    coalesce(p.not_before, p.created_at) AS not_before,
    CASE WHEN q.task_id IS NOT NULL THEN 'conflict' WHEN t.id IS NULL THEN 'orphan'
         ELSE 'admitted' END AS outcome,
    t.state IS NOT NULL AS has_ended
FROM picks p
LEFT JOIN task_queue q
    ON q.tenant = p.tenant AND q.task_id = p.id AND q.task_created_at = p.created_at
LEFT JOIN tasks t ON t.tenant = p.tenant AND t.id = p.id AND t.created_at = p.created_at
