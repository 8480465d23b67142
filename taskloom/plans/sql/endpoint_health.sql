WITH routed AS (
    SELECT *, split_part(uri, '?', 1) AS path,
        CASE WHEN http_method = 'POST' AND path = '/task/create' THEN 'create'
             WHEN http_method = 'GET' AND path = '/task/list' THEN 'list'
             WHEN http_method = 'GET' AND path = '/health' THEN 'health'
             WHEN http_method IN ('GET', 'DELETE') AND regexp_full_match(path, '/task/[^/]+')
                 AND path NOT IN ('/task/create', '/task/list') THEN lower(http_method)
             ELSE 'other' END AS endpoint
    FROM (SELECT DISTINCT * FROM service_log WHERE message = 'response')
)
SELECT logged_at::DATE AS log_date, endpoint, count(*) AS n_calls,
    count(*) FILTER (http_status BETWEEN 400 AND 499) AS n_client_errors,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS n_server_errors,
    list_sort(list(latency_ms))[(count(latency_ms) * 50 + 99) // 100] AS p50_ms,
    list_sort(list(latency_ms))[(count(latency_ms) * 99 + 99) // 100] AS p99_ms
FROM routed GROUP BY ALL
