-- The moment of the task backup.
SELECT TIMESTAMPTZ '2024-01-10 00:00:00+00'
