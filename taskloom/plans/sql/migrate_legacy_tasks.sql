WITH migrated AS (
    SELECT tenant, id, typ, if(l.state IN ('pending', 'running'), NULL, l.state) AS state,
        created_at, not_before,
        coalesce(deleted_at, if(l.state IN ('failed', 'done'), ({{now}}), NULL)) AS inactive_since
    FROM legacy_tasks l
    WHERE typ IN ('type_a', 'type_b', 'type_c')
        AND l.state IN ('pending', 'running', 'deleted', 'failed', 'done')
)
SELECT *, {{tier}} AS tier FROM migrated
