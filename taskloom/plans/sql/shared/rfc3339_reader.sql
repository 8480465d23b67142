-- A lambda that reads a time with a zone, cut to microseconds, or gives null.
lambda t: CASE WHEN NOT starts_with(t, '0000') AND regexp_full_match(t,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
    THEN TRY_CAST(regexp_replace(t, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
END
