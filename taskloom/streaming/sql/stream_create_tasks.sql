SELECT request_key, tenant,
    (printf('%012x', greatest(epoch_us(created_at), 0) // 1000)
        || sha256(tenant || '/' || request_key)[:20])::UUID::VARCHAR AS id,
    typ, NULL::VARCHAR AS state, created_at, not_before, NULL::TIMESTAMPTZ AS inactive_since,
    strftime(created_at, '%Y-%m') AS year_month
FROM ({{create_outcomes}}) WHERE outcome = 'accepted'
