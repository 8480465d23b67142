SELECT t.tenant, id AS task_id, created_at AS task_created_at,
    coalesce(t.not_before, created_at) AS not_before, ({{now}}) AS queued_at, false AS is_running,
    0::SMALLINT AS retries, true AS is_new
FROM tasks t ANTI JOIN task_queue q ON q.tenant = t.tenant AND q.task_id = t.id
WHERE state IS NULL
UNION ALL BY NAME SELECT *, false AS is_new FROM task_queue
