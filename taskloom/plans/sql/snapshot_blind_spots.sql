WITH classed AS (
    SELECT *, CASE
        WHEN tenant NOT IN (SELECT tenant FROM tenants) THEN 'unregistered'
        WHEN n_with_id > 1 THEN 'repeated'
        WHEN state = 'created' OR row_number() OVER (
            PARTITION BY tenant, n_with_id > 1 OR state = 'created' ORDER BY id DESC) <= 1000
            THEN 'listed'
        ELSE 'capped' END AS kind
    FROM ({{task_states}})
)
SELECT tenant, state,
    count(*) FILTER (kind = 'unregistered') AS n_unregistered,
    count(*) FILTER (kind = 'repeated') AS n_repeated,
    count(*) FILTER (kind = 'listed') AS n_listed,
    count(*) FILTER (kind = 'capped') AS n_capped,
    max(created_at) FILTER (kind = 'capped') AS newest_capped_at
FROM classed GROUP BY ALL
