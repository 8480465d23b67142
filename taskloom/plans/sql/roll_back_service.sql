WITH restored AS ({{restore_to_point_in_time}}
), outcomes AS (
    SELECT tenant, id, created_at,
        CASE WHEN r.id IS NULL THEN 'removed'
             WHEN t.id IS NULL THEN 'reinstated'
             WHEN (t.typ, t.state, t.not_before, t.inactive_since)
                 IS DISTINCT FROM (r.typ, r.state, r.not_before, r.inactive_since) THEN 'reverted'
             ELSE 'unchanged' END AS outcome
    FROM tasks t FULL JOIN restored r USING (tenant, id, created_at)
), kept AS (
    SELECT q.* REPLACE (false AS is_running), 'kept' AS queue_row
    FROM task_queue q SEMI JOIN restored r
        ON r.tenant = q.tenant AND r.id = q.task_id AND r.created_at = q.task_created_at
    WHERE queued_at <= TIMESTAMPTZ '2024-01-20 00:00:00+00'
), admitted AS (
    WITH tasks AS (FROM restored), task_queue AS (FROM kept)
    SELECT *, 'admitted' AS queue_row FROM ({{drain_backlog}})
), queue AS (
    SELECT tenant, task_id AS id, task_created_at AS created_at, queue_row
    FROM (FROM kept UNION ALL BY NAME FROM admitted)
), states AS (
    SELECT tenant, id, created_at, count(*) OVER (PARTITION BY tenant, id) AS n_with_id,
        CASE WHEN r.state IS NOT NULL THEN r.state
             WHEN q.id IS NULL THEN 'created'
             WHEN not_before > TIMESTAMPTZ '2024-01-20 00:00:00+00' THEN 'deferred'
             ELSE 'pending' END AS state
    FROM restored r LEFT JOIN (SELECT DISTINCT tenant, id FROM queue) q USING (tenant, id)
), listed AS (
    SELECT tenant, id, created_at FROM states
    WHERE n_with_id = 1 AND tenant IN (SELECT tenant FROM tenants)
    QUALIFY state = 'created'
        OR row_number() OVER (PARTITION BY tenant, state = 'created' ORDER BY id DESC) <= 1000
)
SELECT outcomes.*, coalesce(queue_row, 'none') AS queue_row, state,
    listed.id IS NOT NULL AS is_listed
FROM outcomes
LEFT JOIN queue USING (tenant, id, created_at)
LEFT JOIN states USING (tenant, id, created_at)
LEFT JOIN listed USING (tenant, id, created_at)
