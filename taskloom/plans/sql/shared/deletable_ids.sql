-- The ids with a row that is neither inactive nor running.
SELECT DISTINCT tenant, id FROM tasks t
WHERE inactive_since IS NULL AND NOT (state IS NULL AND EXISTS (
    FROM task_queue q WHERE q.tenant = t.tenant AND q.task_id = t.id AND q.is_running))
