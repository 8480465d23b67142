SELECT tenant, typ, state, count(*) AS n_tasks, min(created_at) AS oldest_created_at
FROM ({{task_states}}) GROUP BY CUBE (tenant, typ, state) HAVING count(*) > 0
