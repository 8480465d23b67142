WITH picks AS (
    SELECT tenant, id AS task_id, created_at AS task_created_at,
        coalesce(not_before, created_at) AS not_before, ({{now}}) AS queued_at,
        false AS is_running, 0::SMALLINT AS retries
    FROM ({{publish_state_snapshot}}) WHERE state = 'created'
    QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY id) <= 100
)
SELECT *, true AS is_new FROM picks ANTI JOIN task_queue USING (tenant, task_id, task_created_at)
UNION ALL BY NAME SELECT *, false AS is_new FROM task_queue
