SELECT t.tenant, t.id, t.typ,
    CASE WHEN t.state IS NOT NULL THEN t.state
         WHEN q.task_id IS NULL THEN 'created'
         WHEN q.is_running THEN 'running'
         WHEN t.not_before > ({{now}}) THEN 'deferred'
         ELSE 'pending' END AS state,
    t.created_at, t.not_before, t.inactive_since
FROM tasks t LEFT JOIN task_queue q ON t.state IS NULL AND q.tenant = t.tenant AND q.task_id = t.id
