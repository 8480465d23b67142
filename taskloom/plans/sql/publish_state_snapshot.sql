SELECT * EXCLUDE (n_with_id) FROM ({{task_states}})
WHERE n_with_id = 1 AND tenant IN (SELECT tenant FROM tenants)
QUALIFY state = 'created'
    OR row_number() OVER (PARTITION BY tenant, state = 'created' ORDER BY id DESC) <= 1000
