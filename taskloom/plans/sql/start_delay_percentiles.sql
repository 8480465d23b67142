WITH delays AS (
    SELECT tenant, typ, (SELECT epoch_us(min(started_at)) FROM job_runs r
        WHERE r.tenant = t.tenant AND r.task = t.id) - epoch_us(greatest(created_at, not_before))
            AS delay
    FROM tasks t
), sorted AS (
    SELECT tenant, typ, count(*) AS n_tasks, count(delay) AS n_started, list_sort(list(delay)) AS d
    FROM delays GROUP BY ALL
)
SELECT * EXCLUDE (d), d[(n_started * 50 + 99) // 100] AS p50_us,
    d[(n_started * 95 + 99) // 100] AS p95_us, d[(n_started * 99 + 99) // 100] AS p99_us,
    d[n_started] AS max_us
FROM sorted
