WITH filled AS (
    SELECT tenant, 'task' AS kind, date_trunc('month', created_at) AS range_start, count(*) AS n
    FROM tasks GROUP BY ALL
    UNION ALL SELECT tenant, 'job', date_trunc('month', started_at), count(*)
    FROM job_runs GROUP BY ALL
), wanted AS (
    SELECT tenant, kind, true AS is_wanted,
        unnest([TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-02-01 00:00:00+00'])
            AS range_start
    FROM (SELECT tenant, unnest(['task', 'job']) AS kind FROM tenants)
)
SELECT tenant, kind || strftime(range_start, '_y%Ym%m') AS part_name, range_start,
    range_start + INTERVAL 1 MONTH AS range_end, coalesce(n, 0) AS n_rows,
    coalesce(is_wanted, false) AS is_wanted
FROM filled FULL JOIN wanted USING (tenant, kind, range_start)
