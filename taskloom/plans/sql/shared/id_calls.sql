-- Distinct calls by id, with the id in normal form or null.
SELECT DISTINCT request_key, tenant, received_at, http_method, {{id_from_spelling}} AS id
FROM (SELECT *, raw_id AS spelling FROM id_requests)
