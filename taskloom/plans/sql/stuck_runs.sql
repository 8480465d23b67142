WITH flagged AS (SELECT DISTINCT tenant, task_id, is_running FROM task_queue WHERE is_running),
open_runs AS (
    SELECT tenant, task AS task_id, count(*) AS n, max(started_at) AS last_started_at
    FROM job_runs WHERE finished_at IS NULL GROUP BY ALL
)
SELECT tenant, task_id,
    CASE WHEN n IS NULL THEN 'flag_without_run' WHEN is_running IS NULL THEN 'run_without_flag'
         WHEN last_started_at < TIMESTAMPTZ '2024-01-30 23:00:00+00' THEN 'overdue' END AS finding,
    coalesce(n, 0) AS n_open_runs, last_started_at
FROM flagged FULL JOIN open_runs USING (tenant, task_id) WHERE finding IS NOT NULL
