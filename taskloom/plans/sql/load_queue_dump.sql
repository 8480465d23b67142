WITH lines AS (
    SELECT *, coalesce(len(texts) = 6 AND coalesce(ints[2], 0) BETWEEN -32768 AND 32767
        AND list_count(texts) = list_count(flags[:1]) + list_count(ints[2:2])
            + list_count(times[3:5]) + list_count(ids[6:]), false) AS ok
    FROM ({{dump_fields}}) WHERE target_table = 'queue'
), decoded AS (
    SELECT line_id, ok, tenant, if(ok, ids[6], NULL) AS task_id,
        if(ok, times[5], NULL) AS task_created_at, if(ok, times[4], NULL) AS not_before,
        if(ok, times[3], NULL) AS queued_at, if(ok, flags[1], NULL) AS is_running,
        if(ok, ints[2], NULL)::SMALLINT AS retries
    FROM lines
), checked AS (
    SELECT d.* EXCLUDE (ok), if(NOT ok, ['malformed'], [v FOR v IN [
        if(is_running IS NULL, 'is_running_not_null', NULL),
        if(d.not_before IS NULL, 'not_before_not_null', NULL),
        if(queued_at IS NULL, 'queued_at_not_null', NULL),
        if(retries < 0, 'retries_check', NULL),
        if(retries IS NULL, 'retries_not_null', NULL),
        if(task_created_at IS NULL, 'task_created_at_not_null', NULL),
        if(task_id IS NOT NULL AND task_created_at IS NOT NULL AND t.id IS NULL, 'task_fk', NULL),
        if(task_id IS NULL, 'task_id_not_null', NULL)] IF v IS NOT NULL]) AS violations
    FROM decoded d
    LEFT JOIN tasks t ON t.tenant = d.tenant AND t.id = d.task_id
        AND t.created_at = d.task_created_at
)
SELECT line_id,
    CASE WHEN len(violations) > 0 THEN 'rejected'
         WHEN EXISTS (FROM task_queue q WHERE q.tenant = c.tenant AND q.task_id = c.task_id
                      AND q.task_created_at = c.task_created_at) THEN 'exists'
         WHEN line_id > min(line_id)
             OVER (PARTITION BY tenant, task_id, task_created_at, violations)
             THEN 'repeated'
         ELSE 'inserted' END AS outcome,
    violations, * EXCLUDE (line_id, violations)
FROM checked c
