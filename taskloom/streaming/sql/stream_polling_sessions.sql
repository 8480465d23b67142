WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER polls + INTERVAL 30 MINUTES AS is_break
    FROM ({{lookups}}) WINDOW polls AS (PARTITION BY tenant, id ORDER BY received_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY tenant, id ORDER BY received_at)
        AS session_no
    FROM paused
)
SELECT tenant, id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_lookups
FROM numbered GROUP BY tenant, id, session_no
