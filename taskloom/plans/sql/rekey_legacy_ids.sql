SELECT tenant, id AS old_id, created_at,
    printf('%012x', greatest(epoch_us(created_at), 0) // 1000) AS time_prefix,
    (time_prefix || sha256(tenant || '/' || id)[:20])::UUID::VARCHAR AS new_id
FROM legacy_tasks
