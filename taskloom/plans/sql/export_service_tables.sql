SELECT *, count(*) AS n_rows
FROM (SELECT 'tenants' AS table_name, tenant FROM tenants
      UNION ALL SELECT 'tasks', tenant FROM tasks
      UNION ALL SELECT 'task_queue', tenant FROM task_queue
      UNION ALL SELECT 'job_runs', tenant FROM job_runs)
GROUP BY ALL
