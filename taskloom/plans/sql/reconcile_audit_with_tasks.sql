SELECT tenant, id, created_at,
    CASE WHEN e.operation IS NULL THEN 'never_logged'
         WHEN e.operation <> 'D' AND t.id IS NULL THEN 'removal_not_logged'
         WHEN e.operation = 'D' AND t.id IS NOT NULL THEN 'still_present'
         WHEN e.operation <> 'D' AND (e.typ, e.state, e.not_before, e.inactive_since)
             IS DISTINCT FROM (t.typ, t.state, t.not_before, t.inactive_since) THEN 'differs'
    END AS finding,
    e.operation AS last_operation, e.executed_at AS last_executed_at
FROM ({{last_entries}}) e FULL JOIN tasks t USING (tenant, id, created_at)
WHERE finding IS NOT NULL
