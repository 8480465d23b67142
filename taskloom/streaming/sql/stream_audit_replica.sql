SELECT tenant, id, typ, state, created_at, not_before, inactive_since, executed_at AS changed_at
FROM ({{last_entries}}) WHERE operation <> 'D'
