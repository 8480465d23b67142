-- The last audit entry of each task row.
FROM ({{log_entries}}) WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant, id, created_at ORDER BY entry_no DESC) = 1
