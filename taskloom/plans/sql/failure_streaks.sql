WITH ended AS (
    SELECT *, lead(finished_at) OVER timeline AS next_end, row_number() OVER timeline AS place,
        place - row_number() OVER (PARTITION BY tenant, state ORDER BY finished_at, started_at, id)
            AS island
    FROM job_runs WHERE finished_at IS NOT NULL AND state IN ('failed', 'done')
    WINDOW timeline AS (PARTITION BY tenant ORDER BY finished_at, started_at, id)
)
SELECT tenant, row_number() OVER (PARTITION BY tenant ORDER BY island) AS streak_no,
    count(*) AS n_runs, count(DISTINCT task) AS n_tasks, min(finished_at) AS first_failed_at,
    max(finished_at) AS last_failed_at, last(next_end ORDER BY place) AS recovered_at
FROM ended WHERE state = 'failed' GROUP BY tenant, island HAVING count(*) >= 5
