-- The names of the 23 measures.
SELECT column_name AS measure
FROM (DESCRIBE sheet_rows)
WHERE regexp_full_match(column_name, 'p\d+|kuss|.|faces|interv')
