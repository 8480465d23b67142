WITH page AS (FROM ({{publish_state_snapshot}}) WHERE tenant = 'quorvane' ORDER BY id DESC LIMIT 10)
SELECT tenant, row_number() OVER (ORDER BY id DESC)::INT AS pos, id, typ, state,
    (SELECT min(id) FROM page HAVING count(*) = 10) AS next_anchor
FROM page
