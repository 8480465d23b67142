WITH calls AS (
    SELECT *, row_number() OVER same_id AS turn, first(received_at) OVER same_id AS first_at
    FROM ({{id_calls}}) WHERE http_method = 'DELETE'
    WINDOW same_id AS (PARTITION BY tenant, id ORDER BY received_at, request_key)
), known AS (
    SELECT tenant, id, bool_or(state = 'deleted') AS was_deleted,
        min(inactive_since) FILTER (state = 'deleted') AS deleted_since
    FROM tasks GROUP BY ALL
)
SELECT c.request_key, c.tenant, c.id,
    CASE WHEN c.id IS NULL THEN 'bad_id'
         WHEN k.id IS NULL THEN 'not_found'
         WHEN d.id IS NOT NULL AND turn = 1 THEN 'deleted'
         WHEN d.id IS NOT NULL OR was_deleted THEN 'already_deleted'
         ELSE 'forbidden' END AS outcome,
    CASE outcome WHEN 'bad_id' THEN 400 WHEN 'not_found' THEN 404 WHEN 'forbidden' THEN 403
         ELSE 200 END AS http_status,
    if(d.id IS NOT NULL, first_at, deleted_since) AS inactive_since
FROM calls c
LEFT JOIN known k ON k.tenant = c.tenant AND k.id = c.id
LEFT JOIN ({{deletable_ids}}) d ON d.tenant = c.tenant AND d.id = c.id
