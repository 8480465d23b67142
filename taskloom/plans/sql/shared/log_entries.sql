-- Distinct audit entries with their image's fields, numbered per task in log order.
WITH once AS (
    SELECT tenant, id, executed_at, operation, row_data AS text, min(userid) AS userid
    FROM task_audit WHERE operation IN ('I', 'U', 'D') GROUP BY ALL
), images AS (
    SELECT *, list_transform(
        [image ->> 'created_at', image ->> 'not_before', image ->> 'inactive_since'],
        {{rfc3339_reader}}) AS times
    FROM (SELECT *, {{strict_object}} AS image FROM once)
)
SELECT tenant, id, executed_at, operation, userid,
    row_number() OVER (
        PARTITION BY tenant, id ORDER BY executed_at, instr('IUD', operation), text) AS entry_no,
    if(json_type(image, 'typ') = 'VARCHAR', image ->> 'typ', NULL) AS typ,
    if(json_type(image, 'state') = 'VARCHAR', image ->> 'state', NULL) AS state,
    times[1] AS created_at, times[2] AS not_before, times[3] AS inactive_since
FROM images
