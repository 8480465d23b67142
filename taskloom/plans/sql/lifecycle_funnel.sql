WITH followed AS (
    SELECT *, EXISTS (FROM job_runs r WHERE r.tenant = t.tenant AND r.task = t.id) AS has_run,
        (SELECT min(queued_at) FROM task_queue q WHERE q.tenant = t.tenant AND q.task_id = t.id)
            AS queued_at
    FROM tasks t
)
SELECT tenant, date_trunc('week', created_at)::DATE AS week_start, count(*) AS n_tasks,
    count(*) FILTER (has_run OR queued_at IS NOT NULL) AS n_admitted,
    count(*) FILTER (has_run) AS n_started, count(*) FILTER (state = 'done') AS n_done,
    count(*) FILTER (state = 'failed') AS n_failed,
    count(*) FILTER (state = 'deleted') AS n_deleted,
    count(*) FILTER (state = 'deleted' AND NOT has_run) AS n_deleted_unstarted,
    avg(epoch_us(queued_at) - epoch_us(created_at)) / 1e6 AS mean_admission_seconds
FROM followed GROUP BY ALL
