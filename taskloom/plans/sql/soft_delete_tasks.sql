WITH hit AS (
    SELECT tenant, id, min(received_at) AS deleted_at
    FROM ({{id_calls}}) JOIN ({{deletable_ids}}) USING (tenant, id)
    WHERE http_method = 'DELETE' GROUP BY ALL
)
SELECT tenant, id, typ, if(deleted_at IS NULL, state, 'deleted') AS state, created_at, not_before,
    coalesce(deleted_at, inactive_since) AS inactive_since
FROM tasks LEFT JOIN hit USING (tenant, id)
