-- The cases whose creation time is readable.
SELECT * FROM all_cases WHERE created_ts IS NOT NULL
