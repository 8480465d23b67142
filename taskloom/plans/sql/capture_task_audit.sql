WITH changes AS (
    SELECT 'I' AS operation, * FROM tasks ANTI JOIN task_backup USING (tenant, id, created_at)
    UNION ALL SELECT 'D', * FROM task_backup ANTI JOIN tasks USING (tenant, id, created_at)
    UNION ALL SELECT 'U', * FROM (FROM tasks EXCEPT FROM task_backup)
        SEMI JOIN task_backup USING (tenant, id, created_at)
)
SELECT tenant, id, created_at, operation, state, ({{now}}) AS executed_at, 'dba' AS userid,
    'batch' AS app,
    json_object('id', id, 'typ', typ, 'state', state,
        'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'),
        'not_before', strftime(not_before, '%Y-%m-%dT%H:%M:%S.%f+00:00'),
        'inactive_since', strftime(inactive_since, '%Y-%m-%dT%H:%M:%S.%f+00:00')
    )::VARCHAR AS row_data
FROM changes
