WITH forms AS (
    SELECT trim(pseudonym, ' ') AS child, count(*) AS n_forms FROM survey_wide GROUP BY ALL
),
sheets AS (
    SELECT trim(pseudo_id, ' ') AS child, count(*) AS n_rows, count(DISTINCT file_name) AS n_files
    FROM sheet_rows
    GROUP BY ALL
)
SELECT
    child,
    coalesce(forms.n_forms, 0) AS n_forms,
    coalesce(sheets.n_rows, 0) AS n_sheet_rows,
    coalesce(sheets.n_files, 0) AS n_files,
    CASE WHEN forms.child IS NULL THEN 'sheets' WHEN sheets.child IS NULL THEN 'survey' ELSE 'both'
    END AS found_in
FROM forms FULL JOIN sheets USING (child)
WHERE child <> ''
