SELECT table_name, tenant, {{tier}} AS tier, count(*) AS n_rows,
    min(inactive_since) AS first_closed_at, max(inactive_since) AS last_closed_at
FROM (SELECT 'tasks' AS table_name, tenant, inactive_since FROM tasks
      UNION ALL SELECT 'job_runs', tenant, finished_at FROM job_runs)
GROUP BY ALL
