SELECT date_trunc('month', executed_at)::DATE AS month_start, userid, app, count(*) AS n_entries,
    count(*) FILTER (operation = 'I') AS n_inserts,
    count(*) FILTER (operation = 'U') AS n_updates,
    count(*) FILTER (operation = 'D') AS n_removals,
    count(*) FILTER (operation = 'U' AND (({{strict_object}}) ->> 'state') = 'deleted')
        AS n_marked_deleted,
    count(DISTINCT tenant) AS n_tenants, count(DISTINCT (tenant, id)) AS n_tasks
FROM (SELECT DISTINCT *, row_data AS text FROM task_audit) GROUP BY ALL
