-- uses: typed_cells
SELECT
    saved_at::DATE AS saved_day,
    count(*) AS n_rows,
    count(*) FILTER (real_id IS NULL OR pseudo_id IS NULL) AS n_without_id,
    count(*) FILTER (kuss IS NULL AND faces IS NULL) AS n_unscored,
    count(*) FILTER (interv = 1) AS n_interventions
FROM typed_cells JOIN (SELECT file_name, row_no, saved_at FROM sheet_rows) USING (file_name, row_no)
GROUP BY ALL
