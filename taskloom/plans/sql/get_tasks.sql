SELECT c.request_key, c.tenant, c.id,
    CASE WHEN c.id IS NULL THEN 'bad_id' WHEN s.id IS NULL THEN 'not_found' ELSE 'found' END
        AS outcome,
    s.typ, s.state, s.created_at, s.not_before, s.inactive_since
FROM ({{id_calls}}) c
LEFT JOIN ({{task_states}}) s ON s.tenant = c.tenant AND s.id = c.id
WHERE c.http_method = 'GET'
QUALIFY row_number() OVER (PARTITION BY c.request_key ORDER BY s.created_at) = 1
