-- An expression: the column `text` as JSON if it is one strict object. DuckDB alone would also
-- accept trailing commas, NaN and infinities.
CASE WHEN json_type(TRY_CAST(text AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'),
        '(?i),\s*[}\]]|nan|inf')
    THEN TRY_CAST(text AS JSON)
END
