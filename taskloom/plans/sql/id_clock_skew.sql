WITH timed AS (
    SELECT tenant, created_at,
        CASE WHEN regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            THEN ('0x' || id[:8] || id[10:13])::BIGINT END AS id_ms,
        id_ms - floor(epoch_us(created_at) / 1000)::BIGINT AS skew,
        CASE WHEN abs(skew) <= 1000 THEN 'in_sync' WHEN abs(skew) <= 86400000 THEN 'drifted'
             ELSE 'unrelated' END AS skew_class
    FROM tasks
)
SELECT tenant, skew_class, count(*) AS n_tasks,
    min(skew) FILTER (skew_class <> 'unrelated') AS min_skew_ms,
    max(skew) FILTER (skew_class <> 'unrelated') AS max_skew_ms,
    sum((epoch_ms(id_ms)::DATE <> created_at::DATE)::INT) FILTER (skew_class <> 'unrelated')::BIGINT
        AS n_other_day
FROM timed GROUP BY ALL
