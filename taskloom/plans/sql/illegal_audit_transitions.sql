WITH pairs AS (
    SELECT *, lag(operation) OVER log AS operation_before, lag(state) OVER log AS from_state
    FROM ({{log_entries}}) WINDOW log AS (PARTITION BY tenant, id ORDER BY entry_no)
)
SELECT tenant, id, entry_no, operation, executed_at,
    CASE WHEN entry_no = 1 AND operation <> 'I' THEN 'no_insert'
         WHEN operation = 'I' AND operation_before IN ('I', 'U') THEN 'double_insert'
         WHEN operation IN ('U', 'D') AND operation_before = 'D' THEN 'after_removal'
         WHEN operation = 'U' AND from_state IN ('deleted', 'failed', 'done')
             AND state IS DISTINCT FROM from_state THEN 'terminal_changed' END AS finding,
    from_state, state AS to_state
FROM pairs WHERE finding IS NOT NULL
