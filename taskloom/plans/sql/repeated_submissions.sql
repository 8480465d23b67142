WITH calls AS (
    SELECT *, coalesce(received_at <= lag(received_at) OVER alike + INTERVAL 10 MINUTES, false)
        AS is_retry
    FROM (SELECT DISTINCT * FROM create_requests WHERE request_id <> '' AND body IS NOT NULL)
    WINDOW alike AS (PARTITION BY tenant, request_id, body ORDER BY received_at, request_key)
), chained AS (
    SELECT *, count(*) FILTER (NOT is_retry) OVER (
        PARTITION BY tenant, request_id, body ORDER BY received_at, request_key) AS chain_no
    FROM calls
)
SELECT request_key, tenant, request_id, first(request_key) OVER links AS original_key,
    row_number() OVER links - 1 AS retry_no,
    epoch_us(received_at) - epoch_us(first(received_at) OVER links) AS delay_us
FROM chained
WINDOW links AS (PARTITION BY tenant, request_id, body, chain_no ORDER BY received_at, request_key)
QUALIFY is_retry
