WITH lines AS (
    SELECT *, coalesce(len(texts) = 6
        AND list_count(texts[:4]) = list_count(times[:3]) + list_count(ids[4:4]), false) AS ok
    FROM ({{dump_fields}}) WHERE target_table = 'task'
), decoded AS (
    SELECT line_id, tenant, if(ok, ids[4], NULL) AS id, if(ok, texts[5], NULL) AS typ,
        if(ok, texts[6], NULL) AS state, if(ok, times[1], NULL) AS created_at,
        if(ok, times[2], NULL) AS not_before, if(ok, times[3], NULL) AS inactive_since,
        if(NOT ok, ['malformed'], [v FOR v IN [
            if(created_at IS NULL, 'created_at_not_null', NULL),
            if(id IS NULL, 'id_not_null', NULL),
            if(not_before > created_at + INTERVAL 1 MONTH, 'not_before_check', NULL),
            if(state NOT IN ('deleted', 'failed', 'done'), 'state_check', NULL),
            if(typ NOT IN ('type_a', 'type_b', 'type_c'), 'typ_check', NULL),
            if(typ IS NULL, 'typ_not_null', NULL)] IF v IS NOT NULL]) AS violations
    FROM lines
)
SELECT line_id,
    CASE WHEN len(violations) > 0 THEN 'rejected'
         WHEN EXISTS (FROM tasks t WHERE t.tenant = d.tenant AND t.id = d.id
                      AND t.created_at = d.created_at) THEN 'exists'
         WHEN line_id > min(line_id) OVER (PARTITION BY tenant, id, created_at, violations)
             THEN 'repeated'
         ELSE 'inserted' END AS outcome,
    violations, * EXCLUDE (line_id, violations)
FROM decoded d
