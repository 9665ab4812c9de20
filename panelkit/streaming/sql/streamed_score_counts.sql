-- uses: typed_cells
SELECT measure, score, interv, count(*) AS n_rows
FROM (SELECT DISTINCT * EXCLUDE (file_name, row_no) FROM typed_cells)
UNPIVOT (score FOR measure IN (kuss, faces))
WHERE pseudo_id IS NOT NULL AND interv IN (0, 1)
GROUP BY ALL
