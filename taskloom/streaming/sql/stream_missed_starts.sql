SELECT tenant, task_id, task_created_at, deadline
FROM (SELECT *, greatest(not_before, queued_at) + INTERVAL 15 MINUTES AS deadline FROM task_queue) q
WHERE deadline <= ({{now}})
    AND NOT EXISTS (FROM job_runs r WHERE r.tenant = q.tenant AND r.task = q.task_id
        AND r.started_at BETWEEN q.queued_at AND q.deadline)
    AND NOT EXISTS (FROM tasks t WHERE t.tenant = q.tenant AND t.id = q.task_id
        AND t.created_at = q.task_created_at AND t.inactive_since <= q.deadline)
