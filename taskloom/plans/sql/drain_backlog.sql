WITH single AS (
    FROM tasks WHERE tenant IN (SELECT tenant FROM tenants)
    QUALIFY count(*) OVER (PARTITION BY tenant, id) = 1
), waiting AS (
    SELECT *, (row_number() OVER (PARTITION BY tenant ORDER BY id) + 99) // 100 AS round_no
    FROM single t ANTI JOIN task_queue q ON q.tenant = t.tenant AND q.task_id = t.id
    WHERE state IS NULL
)
SELECT tenant, id AS task_id, created_at AS task_created_at,
    coalesce(not_before, created_at) AS not_before,
    ({{now}}) + to_minutes(round_no - 1) AS queued_at,
    false AS is_running, 0::SMALLINT AS retries, round_no
FROM waiting
