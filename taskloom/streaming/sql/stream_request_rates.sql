WITH calls AS (
    SELECT request_key, tenant, received_at, 'create' AS kind FROM create_requests
    UNION SELECT request_key, tenant, received_at, 'list' FROM list_requests
    UNION SELECT request_key, tenant, received_at, http_method FROM id_requests
    WHERE http_method IN ('GET', 'DELETE')
)
SELECT tenant, time_bucket(INTERVAL 15 MINUTES, received_at) - to_minutes(back) AS period_start,
    count(*) FILTER (kind = 'create') AS n_create, count(*) FILTER (kind = 'GET') AS n_get,
    count(*) FILTER (kind = 'DELETE') AS n_delete, count(*) FILTER (kind = 'list') AS n_list
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM calls) GROUP BY ALL
