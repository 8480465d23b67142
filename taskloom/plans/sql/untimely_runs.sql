WITH paired AS (
    SELECT r.tenant, r.id, r.started_at, r.task, t.state, t.not_before, t.inactive_since
    FROM job_runs r JOIN ({{earliest_tasks}}) t ON t.tenant = r.tenant AND t.id = r.task
)
SELECT tenant, id, started_at, 'too_early' AS finding, task, not_before AS limit_at,
    epoch_us(not_before) - epoch_us(started_at) AS off_by_us
FROM paired WHERE started_at < not_before
UNION ALL
SELECT tenant, id, started_at, 'after_delete', task, inactive_since,
    epoch_us(started_at) - epoch_us(inactive_since)
FROM paired WHERE state = 'deleted' AND started_at > inactive_since
