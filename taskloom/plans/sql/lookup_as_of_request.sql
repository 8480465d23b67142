SELECT c.request_key, c.tenant, c.id,
    CASE WHEN operation IS NULL THEN 'no_entry' WHEN operation = 'D' THEN 'removed'
         ELSE 'present' END AS outcome,
    executed_at AS as_of,
    if(operation <> 'D', typ, NULL) AS typ, if(operation <> 'D', state, NULL) AS state,
    if(operation <> 'D', not_before, NULL) AS not_before,
    if(operation <> 'D', inactive_since, NULL) AS inactive_since
FROM ({{lookups}}) c
LEFT JOIN ({{log_entries}}) e
    ON e.tenant = c.tenant AND e.id = c.id AND e.executed_at <= c.received_at
QUALIFY row_number() OVER (PARTITION BY c.request_key ORDER BY entry_no DESC) = 1
