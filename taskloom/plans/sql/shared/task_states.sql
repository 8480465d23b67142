-- Every task row with its derived state and the number of rows that share its id.
SELECT t.tenant, t.id, t.typ,
    CASE WHEN t.state IS NOT NULL THEN t.state
         WHEN q.task_id IS NULL THEN 'created'
         WHEN q.is_running THEN 'running'
         WHEN t.not_before > ({{now}}) THEN 'deferred'
         ELSE 'pending' END AS state,
    t.created_at, t.not_before, t.inactive_since,
    count(*) OVER (PARTITION BY t.tenant, t.id) AS n_with_id
FROM tasks t
LEFT JOIN (SELECT tenant, task_id, bool_or(is_running) AS is_running FROM task_queue GROUP BY ALL) q
    ON q.tenant = t.tenant AND q.task_id = t.id
