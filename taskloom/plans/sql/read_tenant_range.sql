SELECT tenant, id, typ, state, created_at, not_before, inactive_since FROM tasks
WHERE tenant = 'quorvane' AND created_at >= TIMESTAMPTZ '2023-11-15 00:00:00+00'
    AND created_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
