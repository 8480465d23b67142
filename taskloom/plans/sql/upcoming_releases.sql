WITH hourly AS (
    SELECT tenant, date_trunc('hour', not_before) AS hour_start, count(*) AS n_released,
        count(*) FILTER (typ = 'type_a') AS n_type_a, count(*) FILTER (typ = 'type_b') AS n_type_b,
        count(*) FILTER (typ = 'type_c') AS n_type_c
    FROM tasks t
    WHERE state IS NULL AND not_before > ({{now}}) AND NOT (
        SELECT bool_or(is_running) FROM task_queue q WHERE q.tenant = t.tenant AND q.task_id = t.id)
    GROUP BY ALL
)
SELECT *, (SELECT coalesce(sum(l.n_released), 0)::BIGINT FROM hourly l
    WHERE l.tenant = h.tenant AND l.hour_start > h.hour_start) AS n_still_deferred
FROM hourly h
