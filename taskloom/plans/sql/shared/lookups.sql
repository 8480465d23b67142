-- Distinct fetch calls with a valid id.
FROM ({{id_calls}}) WHERE http_method = 'GET' AND id IS NOT NULL
