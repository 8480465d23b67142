SELECT tenant, id, state AS old_state, if(state = 'finished', 'done', state) AS new_state,
    new_state IN ('pending', 'running', 'deleted', 'failed', 'done') AS is_valid
FROM legacy_tasks
