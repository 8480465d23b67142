SELECT r.tenant, r.id, r.started_at, r.task,
    bool_or(e.finished_at IS NULL OR e.finished_at > r.started_at) AS is_overlap,
    coalesce(bool_or(e.state = 'done' AND e.finished_at <= r.started_at), false) AS is_after_done
FROM job_runs r
JOIN job_runs e ON e.tenant = r.tenant AND e.task = r.task
    AND (e.started_at, e.id) < (r.started_at, r.id)
GROUP BY ALL HAVING is_overlap OR is_after_done
