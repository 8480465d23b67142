WITH recoded AS (
    SELECT * REPLACE (if(state = 'finished', 'done', state) AS state) FROM legacy_tasks
), migrated AS (
    WITH legacy_tasks AS (FROM recoded) SELECT * EXCLUDE (tier) FROM ({{migrate_legacy_tasks}})
), outcomes AS (
    SELECT tenant, id,
        CASE WHEN m.id IS NULL THEN 'invalid'
             WHEN m.not_before > m.created_at + INTERVAL 1 MONTH THEN 'too_far'
             WHEN EXISTS (FROM tasks t WHERE t.tenant = m.tenant AND t.id = m.id) THEN 'exists'
             ELSE 'merged' END AS outcome
    FROM recoded LEFT JOIN migrated m USING (tenant, id)
), all_tasks AS (
    FROM tasks UNION ALL BY NAME
    FROM migrated SEMI JOIN (FROM outcomes WHERE outcome = 'merged') USING (tenant, id)
), admitted AS (
    WITH tasks AS (FROM all_tasks) FROM ({{drain_backlog}})
), whole_queue AS (
    FROM task_queue UNION ALL BY NAME FROM admitted
), standing AS (
    WITH tasks AS (FROM all_tasks), task_queue AS (FROM whole_queue)
    SELECT s.*, round_no, listed.id IS NOT NULL AS is_listed
    FROM ({{task_states}}) s
    LEFT JOIN ({{publish_state_snapshot}}) listed USING (tenant, id)
    LEFT JOIN admitted a ON a.tenant = s.tenant AND a.task_id = s.id
)
SELECT o.*, typ, state, created_at, not_before, inactive_since, round_no, is_listed
FROM outcomes o LEFT JOIN standing s ON outcome = 'merged' AND s.tenant = o.tenant AND s.id = o.id
