-- An expression: the normal form of the column `spelling`, or null.
CASE WHEN regexp_full_match(spelling, replace(
        '[0-9a-fA-F]{32}|UUID|\{UUID\}|urn:uuid:UUID',
        'UUID', '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'))
    THEN TRY_CAST(regexp_replace(spelling, 'urn:uuid:|[{}]', '', 'g') AS UUID)::VARCHAR
END
