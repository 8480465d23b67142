SELECT tenant, coalesce(b.tier, 'none') AS from_tier, coalesce(t.tier, 'none') AS to_tier,
    count(*) AS n_rows,
    count(*) FILTER ((b.typ, b.state, b.not_before, b.inactive_since)
        IS DISTINCT FROM (t.typ, t.state, t.not_before, t.inactive_since)) AS n_changed
FROM (SELECT *, {{tier}} AS tier FROM task_backup) b
FULL JOIN (SELECT *, {{tier}} AS tier FROM tasks) t USING (tenant, id, created_at)
GROUP BY ALL
