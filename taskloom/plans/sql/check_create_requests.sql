SELECT o.tenant, outcome, count(*) AS n_calls,
    first(request_key ORDER BY received_at, request_key) AS example_key,
    first(body ORDER BY received_at, request_key) AS example_body
FROM ({{create_outcomes}}) o JOIN (SELECT DISTINCT * FROM create_requests) USING (request_key)
GROUP BY ALL
