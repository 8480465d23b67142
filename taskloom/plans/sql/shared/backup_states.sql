-- The listable tasks of the backup with their states at that time.
SELECT tenant, id, typ,
    CASE WHEN state IS NOT NULL THEN state
         WHEN NOT EXISTS (FROM task_queue q WHERE q.tenant = b.tenant AND q.task_id = b.id
                          AND q.queued_at <= ({{backup_time}})) THEN 'created'
         WHEN not_before > ({{backup_time}}) THEN 'deferred'
         ELSE 'pending' END AS state,
    created_at, not_before, inactive_since
FROM task_backup b
WHERE tenant IN (SELECT tenant FROM tenants)
QUALIFY count(*) OVER (PARTITION BY tenant, id) = 1
