WITH trimmed AS (
    SELECT
        file_name, row_no,
        nullif(trim(COLUMNS('_id$|^time|^(p\d+|kuss|.|faces|interv)$'), ' '), '')
    FROM sheet_rows
)
SELECT
    file_name, row_no, real_id, pseudo_id, time_code,
    TRY_CAST(
        regexp_extract(
            coalesce(COLUMNS('^(p\d+|kuss|.|faces|interv)$'), '0'), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1
        ) AS INTEGER
    )
FROM trimmed
