WITH earlier AS (
    FROM ({{backup_states}})
    QUALIFY state = 'created'
        OR row_number() OVER (PARTITION BY tenant, state = 'created' ORDER BY id DESC) <= 1000
), later AS ({{publish_state_snapshot}})
SELECT 'I' AS operation, * FROM later ANTI JOIN earlier USING (tenant, id)
UNION ALL SELECT 'D', * FROM earlier ANTI JOIN later USING (tenant, id)
UNION ALL SELECT 'U', * FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (tenant, id)
