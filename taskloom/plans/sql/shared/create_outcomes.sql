-- The verdict on each distinct create call, without the new id.
WITH bodies AS (
    SELECT *, {{strict_object}} AS object
    FROM (SELECT DISTINCT *, body AS text FROM create_requests)
), fields AS (
    SELECT *, object ->> 'task_type' AS asked_type, object ->> 'not_before' AS asked_text,
        list_transform([object ->> 'not_before'], {{rfc3339_reader}})[1] AS asked_time,
        [k FOR k IN json_keys(object) IF k IN ('task_type', 'not_before')] AS names
    FROM bodies
)
SELECT request_key, tenant,
    CASE WHEN object IS NULL OR len(names) > len(list_distinct(names)) THEN 'malformed'
         WHEN coalesce(asked_type, '') NOT IN ('type_a', 'type_b', 'type_c') THEN 'bad_type'
         WHEN asked_text IS NOT NULL AND asked_time IS NULL THEN 'bad_time'
         WHEN asked_time > received_at + INTERVAL 1 MONTH THEN 'too_far'
         ELSE 'accepted' END AS outcome,
    if(outcome = 'accepted', asked_type, NULL) AS typ,
    if(outcome = 'accepted', received_at, NULL) AS created_at,
    if(outcome = 'accepted', asked_time, NULL) AS not_before
FROM fields
