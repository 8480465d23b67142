SELECT q.tenant, task_id, task_created_at, q.not_before, queued_at
FROM task_queue q
JOIN tasks t ON t.tenant = q.tenant AND t.id = q.task_id AND t.created_at = q.task_created_at
WHERE NOT is_running AND t.state IS NULL AND q.not_before <= (SELECT max(queued_at) FROM task_queue)
