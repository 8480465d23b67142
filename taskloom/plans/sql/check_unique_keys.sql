SELECT *, count(*) AS n_rows
FROM (SELECT 'tasks' AS table_name, tenant, id AS key_value FROM tasks
      UNION ALL SELECT 'task_queue', tenant, task_id FROM task_queue
      UNION ALL SELECT 'job_runs', tenant, id::VARCHAR FROM job_runs
      UNION ALL SELECT 'create_requests', tenant, request_key FROM create_requests)
GROUP BY ALL HAVING count(*) > 1
