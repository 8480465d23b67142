SELECT 'task_queue' AS table_name, tenant, task_id AS row_id, task_created_at AS row_time,
    if(EXISTS (FROM tasks t WHERE t.tenant = q.tenant AND t.id = q.task_id),
        'time_mismatch', 'no_task') AS reason
FROM task_queue q
WHERE NOT EXISTS (
    FROM tasks t WHERE t.tenant = q.tenant AND t.id = q.task_id
        AND t.created_at = q.task_created_at)
UNION ALL
SELECT 'job_runs', tenant, id::VARCHAR, started_at, 'no_task' FROM job_runs r
WHERE NOT EXISTS (FROM tasks t WHERE t.tenant = r.tenant AND t.id = r.task)
UNION ALL
SELECT 'tasks', tenant, id, created_at, 'no_tenant' FROM tasks ANTI JOIN tenants USING (tenant)
