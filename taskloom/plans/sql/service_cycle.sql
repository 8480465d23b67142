WITH added AS (SELECT * EXCLUDE (request_key, year_month) FROM ({{stream_create_tasks}})),
after_deletes AS ({{soft_delete_tasks}}),
changed AS (
    FROM after_deletes
    EXCEPT SELECT tenant, id, typ, state, created_at, not_before, inactive_since FROM tasks
),
final_tasks AS (FROM after_deletes UNION ALL FROM added),
final_queue AS (WITH tasks AS (FROM final_tasks) FROM ({{populate_queue}})),
final_snapshot AS (
    WITH tasks AS (FROM final_tasks), task_queue AS (FROM final_queue)
    FROM ({{publish_state_snapshot}})
),
counts AS (
    SELECT tenant,
        (SELECT count(*) FROM added WHERE tenant = a.tenant) AS n_accepted,
        (SELECT count(DISTINCT request_key) FROM create_requests WHERE tenant = a.tenant)
            AS n_calls,
        (SELECT count(*) FROM changed WHERE tenant = a.tenant) AS n_deleted,
        (SELECT count(*) FROM final_queue WHERE tenant = a.tenant AND is_new) AS n_admitted,
        (SELECT count(*) FROM final_tasks WHERE tenant = a.tenant) AS n_tasks,
        (SELECT count(*) FROM final_snapshot WHERE tenant = a.tenant) AS n_snapshot,
        (SELECT count(*) FROM final_snapshot WHERE tenant = a.tenant AND state = 'created')
            AS n_waiting
    FROM (SELECT tenant FROM tenants UNION SELECT tenant FROM tasks
          UNION SELECT tenant FROM create_requests) a
)
SELECT tenant, n_accepted, n_calls - n_accepted AS n_rejected, n_deleted, n_admitted, n_tasks,
    n_snapshot, n_waiting, n_accepted + n_deleted AS n_audit
FROM counts
