WITH numbered AS (
    SELECT *, least(row_number() OVER tries, 5)::INT AS attempt,
        (epoch_us(started_at) - epoch_us(lag(finished_at) OVER tries)) / 1e6 AS wait
    FROM job_runs WINDOW tries AS (PARTITION BY tenant, task ORDER BY started_at, id)
)
SELECT coalesce(t.typ, 'unknown') AS typ, attempt, count(*) AS n_runs,
    count(*) FILTER (r.state = 'done') AS n_done, count(*) FILTER (r.state = 'failed') AS n_failed,
    n_done / nullif(n_done + n_failed, 0) AS success_rate, avg(wait) AS mean_wait_seconds
FROM numbered r LEFT JOIN ({{earliest_tasks}}) t ON t.tenant = r.tenant AND t.id = r.task
GROUP BY 1, 2
