WITH fields AS (
    SELECT *, unnest(['typ', 'state', 'created_at', 'not_before', 'inactive_since']) AS field_name,
        unnest([typ, state] || [strftime(t, '%Y-%m-%dT%H:%M:%S.%fZ')
            FOR t IN [created_at, not_before, inactive_since]]) AS new_value
    FROM ({{log_entries}})
)
SELECT tenant, id, entry_no, field_name, executed_at, userid,
    lag(new_value) OVER (PARTITION BY tenant, id, field_name ORDER BY entry_no) AS old_value,
    new_value
FROM fields
QUALIFY operation = 'U' AND entry_no > 1 AND old_value IS DISTINCT FROM new_value
