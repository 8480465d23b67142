WITH last_runs AS (
    FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY tenant, task ORDER BY started_at DESC, id DESC) = 1
)
SELECT t.tenant, t.id, typ, coalesce(t.state, r.state) AS state, created_at, not_before,
    coalesce(t.inactive_since, r.finished_at) AS inactive_since, r.id IS NOT NULL AS is_settled
FROM tasks t
LEFT JOIN last_runs r ON r.tenant = t.tenant AND r.task = t.id
    AND t.state IS NULL AND t.inactive_since IS NULL AND r.state IN ('done', 'failed')
    AND r.finished_at <= TIMESTAMPTZ '2024-01-30 23:00:00+00'
