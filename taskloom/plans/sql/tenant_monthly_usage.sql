WITH created AS (
    SELECT tenant, date_trunc('month', created_at)::DATE AS month_start, count(*) AS n
    FROM tasks GROUP BY ALL
), ran AS (
    SELECT tenant, date_trunc('month', started_at)::DATE AS month_start, count(*) AS n,
        sum(epoch_us(finished_at) - epoch_us(started_at)) FILTER (finished_at > started_at)
            AS micros
    FROM job_runs GROUP BY ALL
), used AS (
    SELECT tenant, month_start, coalesce(c.n, 0) AS n_tasks, coalesce(r.n, 0) AS n_runs,
        coalesce(micros, 0) / 1e6 AS run_seconds
    FROM created c FULL JOIN ran r USING (tenant, month_start)
)
SELECT u.*, run_seconds / nullif(sum(run_seconds) OVER (PARTITION BY u.month_start), 0)
    AS run_share,
    n_tasks - coalesce(p.n, 0) AS task_change,
    u.tenant IN (SELECT tenant FROM tenants) AS is_registered
FROM used u
LEFT JOIN created p ON p.tenant = u.tenant AND p.month_start + INTERVAL 1 MONTH = u.month_start
