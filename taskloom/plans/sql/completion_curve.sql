WITH aged AS (
    SELECT typ, coalesce(inactive_since <= now, false) AS has_ended,
        greatest(epoch_us(if(has_ended, inactive_since, now)) - epoch_us(created_at), 0)
            // 3600000000 AS age_hours
    FROM (SELECT *, ({{now}}) AS now FROM tasks) WHERE created_at <= now
), steps AS (
    SELECT typ, age_hours,
        (SELECT count(*) FROM aged o WHERE o.typ = a.typ AND o.age_hours >= a.age_hours)
            AS n_at_risk,
        count(*) AS n_ended
    FROM aged a WHERE has_ended GROUP BY typ, age_hours
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY typ ORDER BY age_hours) AS share_open
FROM steps
