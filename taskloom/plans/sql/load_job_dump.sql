WITH lines AS (
    SELECT *, coalesce(len(texts) = 5 AND list_count(texts[:4])
        = list_count(times[:2]) + list_count(ids[3:3]) + list_count(ints[4:4]), false) AS ok
    FROM ({{dump_fields}}) WHERE target_table = 'job'
), decoded AS (
    SELECT line_id, tenant, if(ok, ints[4], NULL) AS id, if(ok, ids[3], NULL) AS task,
        if(ok, times[1], NULL) AS started_at, if(ok, times[2], NULL) AS finished_at,
        if(ok, texts[5], NULL) AS state,
        if(NOT ok, ['malformed'], [v FOR v IN [
            if(id IS NULL, 'id_not_null', NULL),
            if(started_at IS NULL, 'started_at_not_null', NULL),
            if(state NOT IN ('failed', 'done'), 'state_check', NULL),
            if(task IS NULL, 'task_not_null', NULL)] IF v IS NOT NULL]) AS violations
    FROM lines
)
SELECT line_id,
    CASE WHEN len(violations) > 0 THEN 'rejected'
         WHEN EXISTS (FROM job_runs r WHERE r.tenant = d.tenant AND r.id = d.id
                      AND r.started_at = d.started_at) THEN 'exists'
         WHEN line_id > min(line_id) OVER (PARTITION BY tenant, id, started_at, violations)
             THEN 'repeated'
         ELSE 'inserted' END AS outcome,
    violations, * EXCLUDE (line_id, violations)
FROM decoded d
