-- Each measure cell of the rows that have both identifiers.
-- uses: typed_cells
SELECT file_name, row_no, pseudo_id, measure, cell
FROM typed_cells
UNPIVOT INCLUDE NULLS (cell FOR measure IN (COLUMNS('^(p\d+|kuss|.|faces|interv)$')))
WHERE real_id IS NOT NULL AND pseudo_id IS NOT NULL
