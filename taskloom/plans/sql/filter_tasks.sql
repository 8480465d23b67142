SELECT tenant, id, created_at, typ, state FROM ({{task_states}})
WHERE typ = 'type_a' AND state = 'pending' AND id < '018cc251-f400-0000-0000-000000000000'
