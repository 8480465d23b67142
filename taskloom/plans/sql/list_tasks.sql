WITH calls AS (
    SELECT DISTINCT request_key, tenant, typ,
        if(state = 'processing', 'running', state) AS wanted_state,
        {{id_from_spelling}} AS below,
        coalesce(typ IN ('type_a', 'type_b', 'type_c'), true)
            AND coalesce(wanted_state IN
                ('created', 'pending', 'deferred', 'running', 'deleted', 'failed', 'done'), true)
            AND (anchor IS NULL OR below IS NOT NULL)
            AND (per_page IS NULL OR regexp_full_match(per_page, '[0-9]+')
                AND TRY_CAST(per_page AS UBIGINT) IS NOT NULL) AS is_ok,
        if(is_ok, least(greatest(coalesce(TRY_CAST(per_page AS UBIGINT), 10), 1), 100), NULL)::INT
            AS page_size
    FROM (SELECT *, anchor AS spelling FROM list_requests)
), listed AS (
    SELECT c.request_key, s.id, s.typ, s.state,
        row_number() OVER (PARTITION BY c.request_key ORDER BY s.id DESC) AS pos
    FROM calls c JOIN ({{publish_state_snapshot}}) s USING (tenant)
    WHERE c.is_ok AND coalesce(s.typ = c.typ, true) AND coalesce(s.state = c.wanted_state, true)
        AND coalesce(s.id < c.below, true)
    QUALIFY pos <= c.page_size
)
SELECT request_key, tenant, if(is_ok, 'ok', 'bad_request') AS outcome, page_size,
    coalesce(l.pos, 0)::INT AS pos, l.id, l.typ, l.state,
    max(l.id) FILTER (l.pos = page_size) OVER (PARTITION BY request_key) AS next_anchor
FROM calls LEFT JOIN listed l USING (request_key)
