WITH calls AS (
    SELECT tenant, int_id,
        min(logged_at) FILTER (message = 'request') AS requested_at,
        min(logged_at) FILTER (message = 'response') AS responded_at,
        min(http_method) AS http_method, min(uri) AS uri,
        max(http_status) FILTER (message = 'response') AS http_status,
        max(latency_ms) FILTER (message = 'response') AS latency_ms,
        count(*) FILTER (log_level = 'ERROR') AS n_errors
    FROM (SELECT DISTINCT * FROM service_log WHERE int_id IS NOT NULL) GROUP BY ALL
)
SELECT tenant, int_id,
    CASE WHEN requested_at IS NULL THEN 'no_request' WHEN responded_at IS NULL THEN 'no_response'
         ELSE 'complete' END AS outcome,
    * EXCLUDE (tenant, int_id)
FROM calls WHERE coalesce(requested_at, responded_at) IS NOT NULL
