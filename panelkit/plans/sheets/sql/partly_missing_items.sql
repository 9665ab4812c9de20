-- uses: identified_cells
SELECT
    file_name, row_no, pseudo_id,
    count(*)::INTEGER AS n_missing,
    string_agg(measure, ',' ORDER BY len(measure), measure) AS missing_items
FROM identified_cells
WHERE measure LIKE 'p%' AND cell IS NULL
GROUP BY file_name, row_no, pseudo_id
HAVING count(*) < 15
