WITH replayed AS (
    FROM ({{log_entries}})
    WHERE created_at IS NOT NULL AND executed_at > ({{backup_time}})
        AND executed_at <= TIMESTAMPTZ '2024-01-20 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY tenant, id, created_at ORDER BY entry_no DESC) = 1
)
SELECT tenant, id, typ, state, created_at, not_before, inactive_since
FROM replayed WHERE operation <> 'D'
UNION ALL BY NAME FROM task_backup ANTI JOIN replayed USING (tenant, id, created_at)
