WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY tenant, state ORDER BY id DESC) + 99) // 100
        AS page_no
    FROM ({{task_states}}) WHERE n_with_id = 1
), filled AS (
    SELECT tenant, state, page_no, count(*)::INT AS n_tasks, max(id) AS first_id,
    min(id) AS last_id,
        if(count(*) = 100, min(id), NULL) AS next_anchor
    FROM numbered GROUP BY ALL
)
FROM filled
UNION ALL
SELECT tenant, state, max(page_no) + 1, 0, NULL, NULL, NULL
FROM filled GROUP BY tenant, state HAVING min(n_tasks) = 100
