-- The first task created under each id.
FROM tasks QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY created_at) = 1
