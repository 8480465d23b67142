WITH lives AS (
    SELECT tenant, created_at::DATE AS opens,
        if(inactive_since IS NULL, NULL, greatest(inactive_since, created_at))::DATE AS closes
    FROM tasks
), calendar AS (
    SELECT tenant,
        unnest(range(DATE '2023-07-01', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM (SELECT DISTINCT tenant FROM tasks)
)
SELECT tenant, backlog_date, count(*) FILTER (opens = backlog_date) AS n_opened,
    count(*) FILTER (closes = backlog_date) AS n_closed,
    count(*) FILTER (opens <= backlog_date AND coalesce(closes > backlog_date, true)) AS n_open
FROM calendar JOIN lives USING (tenant) GROUP BY ALL
