WITH both_layouts AS (
    SELECT 'tasks' AS table_name, *, ['deleted', 'failed', 'done'] AS states FROM tasks
    UNION ALL BY NAME
    SELECT 'legacy_tasks' AS table_name, *,
        ['pending', 'running', 'deleted', 'failed', 'done'] AS states
    FROM legacy_tasks
), judged AS (
    SELECT table_name, tenant, id AS row_id, created_at AS row_time, [
        if(not_before > created_at + INTERVAL 1 MONTH, 'not_before_check', NULL),
        if(NOT list_contains(states, state), 'state_check', NULL),
        if(typ NOT IN ('type_a', 'type_b', 'type_c'), 'typ_check', NULL)] AS broken
    FROM both_layouts
    UNION ALL SELECT 'task_queue', tenant, task_id, task_created_at, ['retries_check']
    FROM task_queue WHERE retries < 0
    UNION ALL SELECT 'job_runs', tenant, id::VARCHAR, started_at, ['state_check']
    FROM job_runs WHERE state NOT IN ('failed', 'done')
)
SELECT * EXCLUDE (broken), [rule FOR rule IN broken IF rule IS NOT NULL] AS violations
FROM judged WHERE list_count(broken) > 0
