WITH entries AS (
    SELECT *, operation <> 'D' AND NOT coalesce(lag(operation) OVER log <> 'D'
        AND lag((typ, state, created_at, not_before, inactive_since)) OVER log
            IS NOT DISTINCT FROM (typ, state, created_at, not_before, inactive_since), false)
                AS starts
    FROM ({{log_entries}}) WINDOW log AS (PARTITION BY tenant, id ORDER BY entry_no)
)
SELECT tenant, id, row_number() OVER (PARTITION BY tenant, id ORDER BY entry_no) AS version_no,
    typ, state, created_at, not_before, inactive_since, executed_at AS valid_from,
    (SELECT min(n.executed_at) FROM entries n
     WHERE n.tenant = e.tenant AND n.id = e.id AND n.entry_no > e.entry_no
        AND (n.starts OR n.operation = 'D')) AS valid_to
FROM entries e WHERE starts
