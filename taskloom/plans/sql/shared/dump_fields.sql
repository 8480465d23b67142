-- Each dump line's fields, read in every way that a field can be read.
SELECT *,
    [nullif(f, '\N') FOR f IN string_split(line_text, chr(9))] AS texts,
    [CASE WHEN NOT starts_with(f, '0000') AND regexp_full_match(f,
        '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-]([01]\d|2[0-3])(:[0-5]\d)?')
        THEN TRY_CAST(f AS TIMESTAMPTZ) END FOR f IN texts] AS times,
    [CASE WHEN regexp_full_match(f, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        THEN lower(f) END FOR f IN texts] AS ids,
    [CASE WHEN regexp_full_match(f, '-?[0-9]+') THEN TRY_CAST(f AS BIGINT) END FOR f IN texts]
        AS ints,
    [CASE f WHEN 't' THEN true WHEN 'f' THEN false END FOR f IN texts] AS flags
FROM dump_lines
