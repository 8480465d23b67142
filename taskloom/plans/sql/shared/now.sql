-- The clock: the moment of the export.
SELECT TIMESTAMPTZ '2024-01-31 00:00:00+00'
