WITH days AS (
    SELECT *, unnest(range(TIMESTAMPTZ '2023-07-01 00:00:00+00',
        TIMESTAMPTZ '2024-01-31 00:00:00+00', INTERVAL 24 HOURS)) AS midnight
    FROM job_runs
), pieces AS (
    SELECT tenant, midnight, greatest(started_at, midnight) AS opens,
        least(finished_at, midnight + INTERVAL 24 HOURS) AS closes
    FROM days WHERE opens < closes
), steps AS (
    SELECT tenant, midnight, moment, sum(step) AS step
    FROM (SELECT *, unnest([opens, closes]) AS moment, unnest([1, -1]) AS step FROM pieces)
    GROUP BY ALL
), levels AS (
    SELECT *, sum(step) OVER sweep::BIGINT AS n,
        epoch_us(lead(moment) OVER sweep) - epoch_us(moment) AS lasts
    FROM steps WINDOW sweep AS (PARTITION BY tenant, midnight ORDER BY moment)
)
SELECT tenant, midnight::DATE AS run_date, max(n) AS peak_runs,
    first(moment ORDER BY n DESC, moment) AS peak_at, sum(lasts) FILTER (n > 0)::BIGINT AS busy_us
FROM levels GROUP BY ALL
