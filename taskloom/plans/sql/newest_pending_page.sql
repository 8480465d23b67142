SELECT tenant, row_number() OVER newest::INT AS pos, id, typ, state,
    nth_value(id, 10) OVER newest AS next_anchor
FROM ({{task_states}}) WHERE n_with_id = 1 AND typ = 'type_a' AND state = 'pending'
WINDOW newest AS (
    PARTITION BY tenant ORDER BY id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY pos <= 10
